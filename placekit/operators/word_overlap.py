"""Exact set-similarity join on names, based on word overlap.

Two names are similar if they share at least two words and at least 80% of the words in the
shorter name. If up to m words of a name may be missing, a match must contain one of its m + 1
rarest words, so only those are used as join keys (prefix filtering; Chaudhuri et al., 2006).
Common words such as 'health' are therefore rarely join keys, and are salted to limit skew.

A thousand names that differ in one word produce half a million pairs. Only :func:`similar_pairs`
enumerates them; :func:`similarity_edges` is enough for pair counts and connected components.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from placekit.functions.text import comparison_form
from placekit.operators.frames import aggregate, checkpoint, compute_once
from placekit.operators.lookup import with_group_aggregates

_NAMES_PER_SHARD = 1000


def distinct_names(
    rows: DataFrame, name_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct normalized ``name`` per scope, with ``first_row_id`` and ``rows``."""
    normalized = compute_once(
        rows.select(*scope, "row_id", name_column),
        {"name": comparison_form(name_column)},
    )
    return checkpoint(
        normalized.where(isnotnull("name"))
        .groupBy(*scope, "name")
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("rows"))
    )


def similar_pairs(names: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each similar pair within a scope once, with the lower ``first_row_id`` first."""
    postings = _postings(names, scope)
    pairs = _overlaps(_probes(postings, scope), postings, scope).where(
        "array(own_size, one.first_row_id) < array(size(words), other.first_row_id)"
    )
    ordered = pairs.selectExpr(
        "*", "least(one, other) AS first", "greatest(one, other) AS second"
    )
    return ordered.selectExpr(
        *scope,
        *(
            f"{side}.{field} AS {field}{suffix}"
            for field in ("first_row_id", "name", "rows")
            for suffix, side in enumerate(("first", "second"), start=1)
        ),
        "size(shared) AS shared_words",
        "size(shared) / size(words) AS similarity_score",
    )


def similarity_edges(names: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as the similar pairs.

    Words unique to one name are dropped. A name that can still match with one more word missing
    is expanded into its leave-one-out word sets, and each distinct set is probed once, using the
    first name that has it. Mutually similar names therefore form a star graph. The result may
    contain self-loops.

    Within a scope, ``pair_ends`` sums to twice the number of similar pairs.
    """
    postings = _postings(names, scope)
    # A name with all n words matches all n sets. The full set, weighted 1 - n, offsets the overcount.
    word_sets = """inline(if(needed = size(ranked) - 1,
        array_append(
            transform(ranked, word -> (array_remove(ranked, word) AS ranked, needed, 1 AS weight)),
            (ranked, size(ranked) AS needed, 1 - size(ranked) AS weight)),
        array((ranked, needed, 1 AS weight))))"""
    probes = aggregate(
        _probes(postings, scope).selectExpr(*scope, "one", "own_size", word_sets),
        [*scope, "ranked", "needed", "own_size"],
        F.min("one").alias("one"),
        F.sum("weight").alias("weight"),
    )
    # The first name's self-loop represents the self-matches of all names with that set. Names of
    # equal size match in both directions; other pairs are counted from the shorter name only.
    endpoint_count = "if(one = other, 0, 1 + int(sign(size(words) - own_size)))"
    return _overlaps(probes, postings, scope).selectExpr(
        *scope, "one", "other", f"weight * {endpoint_count} AS pair_ends"
    )


def _postings(names: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build an inverted index: one row per name and shared word, with the word's frequency."""
    tokenized = compute_once(names, {"words": array_distinct(split("name", " "))})
    postings = tokenized.where("size(words) > 1").selectExpr(
        *scope,
        "struct(first_row_id, name, rows) AS other",
        "words",
        "explode(words) AS word",
    )
    frequency = count("*").alias("frequency")
    with_frequency = with_group_aggregates(
        postings, [*scope, "word"], frequency, min_rows=2
    )
    return with_frequency.where("frequency IS NOT NULL")


def _probes(postings: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return names (``one``) with at least ``needed`` shared words, ``ranked`` rarest first."""
    names = aggregate(
        postings.selectExpr(
            *scope, "other AS one", "size(words) AS own_size", "frequency", "word"
        ),
        [*scope, "one", "own_size"],
        expr("sort_array(collect_list(struct(frequency, word))) AS ranked"),
        expr("greatest(2, int((4 * own_size + 4) div 5)) AS needed"),
    )
    return names.where("size(ranked) >= needed")


def _overlaps(
    probes: DataFrame, postings: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Join each probe once to every name with at least ``needed`` of its ``ranked`` words."""
    num_shards = ceil(col("frequency") / _NAMES_PER_SHARD)
    prefixes = probes.selectExpr(
        "*", "inline(slice(ranked, 1, size(ranked) - needed + 1))"
    )
    replicated = prefixes.withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    salted = postings.withColumn(
        "shard", pmod(xxhash64("other.first_row_id"), num_shards)
    )
    candidates = replicated.join(
        salted.drop("frequency").hint("merge"), [*scope, "word", "shard"]
    )
    candidates = compute_once(
        candidates, {"shared": array_intersect("ranked.word", "words")}
    )
    # A pair can match on several words; deduplicate by keeping the match on its rarest shared word.
    return candidates.where("size(shared) >= needed AND get(shared, 0) = word")
