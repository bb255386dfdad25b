"""Fuzzy matching of school names by the Jaccard similarity of their character bigrams.

Names within a district are compared only if they share a MinHash LSH band (Broder, 1997).
With 30 bands of 5 values, a pair at the threshold is found with probability 99.6%, while
a pair with similarity 0.1 becomes a candidate about once in 3,000 times. Every candidate
is then verified using its exact similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    btrim,
    col,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    size,
)

from placekit.functions.facilities import name_slug
from placekit.functions.text import Text, any_of_pattern, is_present
from placekit.operators.frames import checkpoint, compute_once, stage, union_all
from placekit.operators.lookup import salted_join
from placekit.session import get_shuffle_partitions

# Stop words that do not help identify a school.
GENERIC_WORDS = ("primary", "secondary", "nursery", "school")
MIN_SIMILARITY = 0.7

_BANDS = 30
_BAND_SIZE = 5


def name_core(name: Text) -> Column:
    """Return a name's core: its slug without stop words or words under four characters."""
    drop_pattern = rf"(?<![^-])(?:{any_of_pattern(GENERIC_WORDS)}|[^-]{{1,3}})(?:-|\z)"
    return btrim(regexp_replace(name_slug(name), drop_pattern, ""), lit("-"))


def match_school_names(queries: DataFrame, register: DataFrame) -> DataFrame:
    """Match names within each district, returning ``wanted_id``, ``register_id`` and ``similarity``.

    Both inputs need ``row_id``, a cleaned ``district`` and ``school_name``. Identical name
    cores always match, and the search runs once per distinct core.
    """
    schools = union_all(
        [
            df.select(
                "row_id", "district", "school_name", lit(is_query).alias("is_wanted")
            )
            for df, is_query in ((queries, True), (register, False))
        ]
    ).where(isnotnull("district") & is_present("school_name"))
    schools = checkpoint(
        compute_once(schools, {"core": name_core("school_name")})
        .where("core != ''")
        .drop("school_name")
    )
    matches = checkpoint(_similar_cores(schools))
    left = schools.where("is_wanted").selectExpr(
        "row_id AS wanted_id", "district", "core"
    )
    right = schools.where("NOT is_wanted").selectExpr(
        "row_id AS register_id", "district", "core AS other"
    )
    pairs = salted_join(
        salted_join(left, matches, ["district", "core"]), right, ["district", "other"]
    )
    return pairs.select("wanted_id", "register_id", "similarity")


def _similar_cores(schools: DataFrame) -> DataFrame:
    # Cores are ASCII, so each bigram fits in a small integer, which compares faster than a string.
    bigrams = """transform(sequence(1, length(core) + 1), at ->
        128 * ascii(substr('-' || core, at, 1)) + ascii(substr(core || '-', at, 1)))"""
    # Checkpoint to keep each core's generated id stable; the search uses it as a surrogate key.
    cores = checkpoint(
        schools.groupBy("district", "core")
        .agg(
            expr("bool_or(is_wanted) AS asks"),
            expr("bool_or(NOT is_wanted) AS is_offered"),
        )
        .selectExpr(
            "*",
            f"array_distinct({bigrams}) AS pieces",
            "monotonically_increasing_id() no",
        )
    )
    bands = stage(_minhash_bands(cores))
    query_bands = bands.where("asks").select("band", "no")
    register_bands = bands.where("is_offered").selectExpr("band", "no AS other_no")
    candidates = (
        salted_join(query_bands, register_bands, ["band"]).drop("band").distinct()
    )
    right_cores = cores.selectExpr(
        "no AS other_no", "district", "core AS other", "pieces AS theirs"
    )
    pairs = candidates.join(cores, "no").join(right_cores, ["other_no", "district"])
    return (
        compute_once(pairs, {"shared": size(array_intersect("pieces", "theirs"))})
        .withColumn(
            "similarity", expr("shared / (size(pieces) + size(theirs) - shared)")
        )
        .where(col("similarity") >= MIN_SIMILARITY)
        .select("district", "core", "other", "similarity")
    )


def _minhash_bands(cores: DataFrame) -> DataFrame:
    """Compute each core's MinHash bands by aggregating exploded bigrams within its partition."""
    hashed = cores.repartition(
        get_shuffle_partitions(cores.sparkSession), "no"
    ).selectExpr(
        "no",
        "asks",
        "is_offered",
        "explode(transform(pieces, p -> xxhash64(district, p))) AS piece",
    )
    minhashes = ", ".join(
        f"min(xxhash64(piece, seed + {i}))" for i in range(_BAND_SIZE)
    )
    return (
        hashed.selectExpr(
            "*", f"explode(sequence(1, {_BANDS * _BAND_SIZE}, {_BAND_SIZE})) AS seed"
        )
        .groupBy("no", "asks", "is_offered", "seed")
        .agg(expr(f"xxhash64({minhashes}) AS band"))
    )
