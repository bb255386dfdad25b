"""An exact edit distance join that uses signature blocking to avoid a cross join.

Names are compared only if they share a signature, which names within k edits always do:

* Short names use their deletion neighbourhood: all variants with up to k characters
  deleted (Mor and Fraenkel, 1982).
* Long candidates use their k + 1 segments, at least one of which is unchanged and only
  slightly shifted after k edits (Li et al., "Pass-Join", 2011).
* Scopes with few candidates compare all pairs, which is cheaper than generating signatures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    count_if,
    explode,
    expr,
    levenshtein,
    lit,
    lower,
    when,
)

from placekit.operators.frames import stage, union_all
from placekit.operators.lookup import salted_join, with_group_aggregates

_SMALL_CANDIDATE_LIMIT = 32
# Above this length, segments are too long to be just a common suffix such as "Town Council".
_SHORT_NAME_LENGTH = 48


def edit_distance_join(
    names: DataFrame, candidates: DataFrame, scope: Sequence[str], max_edits: int
) -> DataFrame:
    """Join each ``name`` to every ``candidate`` in the same scope within ``max_edits`` edits.

    Both inputs must have distinct rows of the scope columns and ``name``. Matching is
    case-insensitive, and ``edits`` is the Levenshtein distance.
    """
    combined = union_all(
        [
            df.select(*scope, "name", lit(is_candidate).alias("is_candidate"))
            for df, is_candidate in ((names, False), (candidates, True))
        ]
    )
    combined = with_group_aggregates(
        combined,
        scope,
        count_if("is_candidate").alias("candidates"),
        bool_and("is_candidate").alias("unasked"),
    )
    combined = combined.where("candidates > 0 AND NOT unasked").withColumn(
        "text", lower("name")
    )

    signatures = (
        when(col("candidates") <= _SMALL_CANDIDATE_LIMIT, array(lit(0)))
        .when(col("is_candidate"), _signatures(max_edits, slack=0))
        .otherwise(_signatures(max_edits, slack=max_edits))
    )
    signature = explode(array_distinct(signatures)).alias("signature")
    signature_df = stage(
        combined.select(*scope, "name", "text", "is_candidate", signature)
    )
    query_df = signature_df.where("NOT is_candidate").drop("is_candidate")
    candidate_df = signature_df.where("is_candidate").drop("is_candidate")
    candidate_df = candidate_df.withColumnsRenamed(
        {"name": "candidate", "text": "other_text"}
    )
    pairs = salted_join(query_df, candidate_df, ["signature", *scope])
    edits = levenshtein("text", "other_text", max_edits).alias("edits")
    return (
        pairs.select(*scope, "name", "candidate", edits).where("edits >= 0").distinct()
    )


def _signatures(max_edits: int, slack: int) -> Column:
    """Build blocking signatures for ``text``, allowing a length difference of up to ``slack``."""
    deletion_variants = "array(text)"
    for _ in range(max_edits):
        deletion_variants = f"""array_distinct(flatten(transform({deletion_variants}, rest ->
            transform(sequence(0, length(rest)), at -> left(rest, at) || substr(rest, at + 2)))))"""
    width = f"int(size div {max_edits + 1})"
    segments = f"""flatten(flatten(
        transform(sequence(length(text) - {slack}, length(text) + {slack}), size ->
        transform(sequence(0, {max_edits}), piece ->
        transform(sequence(-{slack}, {slack}), shift -> xxhash64(size, piece,
            substr(text, piece * {width} + shift + 1, {width})))))))"""
    return expr(f"""concat(
            if(length(text) - {slack} <= {_SHORT_NAME_LENGTH},
                transform({deletion_variants}, rest -> xxhash64(rest)), array()),
            if(length(text) + {slack} > {_SHORT_NAME_LENGTH}, {segments}, array()))""")
