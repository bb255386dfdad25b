"""Column expressions for whitespace, missing values, numeric parsing, casing and slugs.

All functions use built-in Spark expressions. Most input values are already clean, so a
single anchored regex check lets them skip the expensive rewrites. Patterns use possessive
quantifiers to keep matching linear on arbitrarily long free text.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Mapping
from functools import cache, lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    contains,
    equal_null,
    expr,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    rint,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

Text = Column | str

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Case-insensitive null placeholders found in manual entry and spreadsheet exports.
MISSING_WORDS = ("na", "n/a", "nan", "none", "null")

_MISSING_WORD = f"(?i:{'|'.join(MISSING_WORDS)})"
_MISSING = rf"(?U)\A\s*+{_MISSING_WORD}?\s*+\z"
_NUMBER = r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
_SHORT_CAPITALS = r"(?<![^ ])([^ \p{Ll}])([^ \p{Ll}])([^ \p{Ll}]?)(?![^ ])"
_CAMEL_WORD = r"(?:[A-Z][a-zà-öø-ÿ.'’-]++|[A-Z0-9/&]{1,3}+)"
_CAMEL_CASED = rf"\A(?!{_MISSING_WORD}\z){_CAMEL_WORD}(?: {_CAMEL_WORD})*+\z"
_EXACT_DOUBLE_LIMIT = 2.0**53


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Cache the expression that a function builds for the given column names.

    Each expression node takes several JVM calls to build, and jobs repeatedly apply the
    same large expressions to the same columns.
    """

    # Expressions are tied to a SparkContext's JVM, so the context is part of the cache key.
    @lru_cache(maxsize=1024)
    def build_cached(context: SparkContext, *args: str) -> Column:
        return builder(*args)

    @wraps(builder)
    def wrapper(*args, **kwargs):
        if kwargs or not all(isinstance(arg, str) for arg in args):
            return builder(*args, **kwargs)
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper


def column(text: Text) -> Column:
    """Return a Column, given either a Column or a column name."""
    return col(text) if isinstance(text, str) else text


def quoted(name: str) -> str:
    """Quote a column name read from a file, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Build a SQL string literal unaffected by session escaping or variable substitution."""
    if re.fullmatch(r"[\w ./-]*", text):
        return f"'{text}'"
    return f"string(X'{text.encode().hex()}')"


def text_array(texts: Iterable[str]) -> Column:
    """Build a string array literal."""
    return expr(f"CAST(array({', '.join(map(sql_text, texts))}) AS array<string>)")


def any_of_pattern(texts: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings."""
    return "(?:" + "|".join(re.escape(text) for text in texts) + ")"


def matches(text: Text, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text."""
    return regexp_like(text, lit(pattern))


def contains_any(text: Text, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    substrings = list(substrings)
    if len(substrings) == 1:
        return contains(text, lit(substrings[0]))
    return matches(text, any_of_pattern(substrings)) if substrings else lit(False)


def replace_each(text: Text, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )


def lookup_value(text: Text, mapping: Mapping[str, str]) -> Column:
    """Look up the text in a small config mapping, returning null if it is not a key."""
    if not mapping:
        return lit(None).cast("string")
    entries = ", ".join(sql_text(item) for pair in mapping.items() for item in pair)
    return try_element_at(expr(f"map({entries})"), text)


@built_once
def trim(text: Text) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


@built_once
def squeeze(text: Text) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(regexp_replace(text, r"(?U)\s++", " "))


@built_once
def present(text: Text) -> Column:
    """Convert blanks and null placeholders to null, leaving other values unchanged."""
    return when(matches(text, _MISSING), None).otherwise(column(text))


@built_once
def is_present(text: Text) -> Column:
    """Check that the text is not null, blank or a null placeholder. Never returns null."""
    return equal_null(matches(text, _MISSING), lit(False))


@built_once
def blank_if_null(text: Text) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


@built_once
def blank_if_missing(text: Text, filler: str = "") -> Column:
    """Replace missing values with ``filler``, leaving other values unchanged."""
    return when(is_present(text), column(text)).otherwise(filler)


@built_once
def comparison_form(text: Text) -> Column:
    """Lowercase free text and collapse whitespace for comparison; return null if missing."""
    return lower(squeeze(present(text)))


def is_number(text: Text) -> Column:
    """Check whether the text is a plain decimal number with an optional exponent."""
    return matches(text, _NUMBER)


def _extract_number(text: Text) -> Column:
    # Return null instead of '' on no match to avoid the exception overhead of a failed cast.
    return when(is_number(text), regexp_extract(text, _NUMBER, 1))


@built_once
def number(text: Text) -> Column:
    """Parse a plain decimal as a double; return null for other input like '1,200' or '45%'."""
    return _extract_number(text).cast("double")


@built_once
def whole_number(text: Text) -> Column:
    """Parse a whole number that fits in 32 bits ('30.0' becomes 30); otherwise return null."""
    value = number(text)
    return when(equal_null(rint(value), value), value.try_cast("int"))


@built_once
def head_count(text: Text) -> Column:
    """Parse a number and truncate toward zero; return 0 if invalid or it overflows 64 bits."""
    value = number(text)
    count = when(
        F.abs(value) < _EXACT_DOUBLE_LIMIT, value.try_cast("bigint")
    ).otherwise(_extract_number(text).try_cast("decimal(38,18)").try_cast("bigint"))
    return coalesce(count, lit(0))


@built_once
def camel_case(text: Text) -> Column:
    """Capitalise each word, keeping acronyms of up to three characters; return null if missing.

    For example, 'ABO-EAST hc II' becomes 'Abo-east Hc II'.
    """
    # squeeze() removes all tabs, so tab + space is a safe temporary delimiter that makes
    # initcap treat each letter of an acronym as a separate word.
    delimited = regexp_replace(squeeze(text), _SHORT_CAPITALS, "$1\t $2\t $3")
    return when(matches(text, _CAMEL_CASED), column(text)).when(
        is_present(text), replace(initcap(delimited), lit("\t "))
    )


def title_case(text: Text) -> Column:
    """Uppercase letters not preceded by a cased letter: "n'go-east" becomes "N'Go-East"."""
    segments = split(
        text, r"(?<![\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])(?=\p{L})"
    )
    capitalised = transform(
        segments,
        lambda segment: concat(
            upper(substring(segment, 1, 1)), substr(segment, lit(2))
        ),
    )
    return array_join(capitalised, "")


@cache
def _ascii_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map uppercase and accented letters to a-z."""
    mapping = dict(zip(string.ascii_uppercase, string.ascii_lowercase))
    for letter in map(chr, range(0x80, 0x2200)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base in string.ascii_letters:
            mapping[letter] = base.lower()
    return "".join(mapping), "".join(mapping.values())


def is_plain_ascii(text: Text, except_after: Iterable[str] = ()) -> Column:
    """Check for non-missing text made of ASCII alphanumeric words separated by single spaces.

    Returns false if a space follows any string in ``except_after``.
    """
    space = "".join(f"(?<!{re.escape(suffix)})" for suffix in except_after) + " "
    return matches(
        text, rf"\A(?!{_MISSING_WORD}\z)\p{{Alnum}}++(?:{space}\p{{Alnum}}++)*+\z"
    )


def slugify_ascii(text: Text, separator: str = "-") -> Column:
    """Slugify text that satisfies :func:`is_plain_ascii`."""
    return lower(replace(text, lit(" "), lit(separator)))


def slugify_unicode(text: Text, separator: str = "-") -> Column:
    """Slugify any text. The input is evaluated only once, so it can be an expensive expression."""
    folded = regexp_replace(translate(text, *_ascii_folding_table()), r"\p{M}++", "")
    return btrim(regexp_replace(folded, "[^a-z0-9]++", separator), lit(separator))


@built_once
def slug(text: Text, separator: str = "-") -> Column:
    """Convert text to a lowercase ASCII slug: 'Café (St. Abo)' becomes 'cafe-st-abo'."""
    return when(is_plain_ascii(text), slugify_ascii(text, separator)).otherwise(
        slugify_unicode(text, separator)
    )


def file_name(path: Text) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)
