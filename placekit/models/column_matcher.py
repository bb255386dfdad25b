"""Infer standard column names from cell values when file headers are unreliable.

Each column is profiled by the fraction of its cells that have each feature (``trait``), such as a
format, a last word, or a match with a known parish. Naive Bayes scores the profiles, and names are
assigned greedily by confidence so that each is used at most once per file. The weights are stored
in a table that grows with the training files, as integers so that sums are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    count,
    create_map,
    expr,
    flatten,
    isnull,
    lower,
    map_concat,
    map_contains_key,
    map_values,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from placekit.functions.places import LEVELS, strip_qualifiers
from placekit.functions.text import number, squeeze, text_array
from placekit.operators.frames import aggregate, checkpoint, compute_once, stage
from placekit.operators.lookup import GROUP_ROWS, Lookup, GroupSummary
from placekit.sources.raw_csv import explode_records

STANDARD_NAMES = (
    "district",
    "county",
    "subcounty",
    "parish",
    "village",
    "school_name",
    "ownership",
    "year",
    "gender",
    "latitude",
    "longitude",
)
COLUMN_KEY = ["file_id", "column_no"]

# Cell features, derived from the numeric value or lowercased text and the matching place levels.
_FEATURES = {
    "form": r"""nvl2(figure, 'decimals ' || length(regexp_extract(words, '[.]([0-9]{1,4})', 1)),
        left(regexp_replace(regexp_replace(words, r'\p{L}++', 'a'), '[0-9]++', '9'), 7))""",
    "word": """nvl2(figure, 'size ' || floor(3 * log2(1 + least(abs(figure), 1e18))),
        right(substring_index(words, ' ', -1), 24))""",
    "levels": "if(figure IS NULL, to_json(levels), NULL)",
}
# Non-standard columns are too heterogeneous to model as a single class.
_CLASSES = (*STANDARD_NAMES, "other text", "other number")
# Features seen in fewer training columns than this are pooled into one rare bucket per kind.
_MIN_COLUMNS = 3
# Smoothing pseudocount: the number of average columns added to each class.
_SMOOTHING = 1.0
_WEIGHT_UNITS = 1000


@dataclass(frozen=True)
class ColumnMatcher:
    """A fitted model holding the known ``places`` per level and the ``weights`` per feature."""

    places: DataFrame
    weights: DataFrame

    @classmethod
    def learn(
        cls, chunks: DataFrame, labels: DataFrame, master: DataFrame
    ) -> ColumnMatcher:
        """Fit on files with a ``label`` per column: one of :data:`STANDARD_NAMES`, or null."""
        names = master.select(
            posexplode(_base_place_names(LEVELS)).alias("depth", "name")
        ).dropna()
        places = checkpoint(
            names.selectExpr("depth || name AS key", "true AS value").distinct()
        )
        fallback_label = expr("if(is_numeric, 'other number', 'other text')")
        examples = _profile_columns(chunks, places).join(
            labels.select(*COLUMN_KEY, "label"), COLUMN_KEY
        )
        return cls(
            places,
            _fit_weights(
                examples.withColumn("label", coalesce("label", fallback_label))
            ),
        )

    def predict(self, chunks: DataFrame) -> DataFrame:
        """Return ``filled_cells`` and the ``predicted`` name (or null) of each non-empty column."""
        features = _profile_columns(chunks, self.places)
        lookup_keys = ["array(kind, trait)", "array(kind, NULL)"]
        weighted = Lookup(self.weights).probe(features, lookup_keys, "found")
        weights = "coalesce(found[0], found[1])"
        scores = (f"sum(bigint(share * {weights}[{i}]))" for i in range(len(_CLASSES)))
        columns = weighted.groupBy(*COLUMN_KEY, "filled_cells").agg(
            expr(f"array({', '.join(scores)}) AS scores")
        )
        columns_agg = expr("collect_list((column_no, filled_cells, scores)) AS columns")
        files = compute_once(
            aggregate(columns, ["file_id"], columns_agg),
            {"given": _assign_names_greedily()},
        )
        return files.selectExpr("file_id", "given", "inline(columns)").selectExpr(
            *COLUMN_KEY, "filled_cells", "try_element_at(given, column_no) AS predicted"
        )


def accuracy_per_name(predictions: DataFrame) -> DataFrame:
    """Compute accuracy over non-empty columns for each ``label``, including the null label."""
    counts = expr("count(*) AS columns"), expr("count_if(predicted <=> label) AS right")
    per_name = predictions.where("filled_cells > 0").groupBy("label").agg(*counts)
    return per_name.withColumn("accuracy", col("right") / col("columns"))


def _base_place_names(column_names: Sequence[str]) -> Column:
    """Return an array of place names, one per level, lowercased and stripped of qualifiers."""
    return array(
        *(
            lower(strip_qualifiers(name, level))
            for name, level in zip(column_names, LEVELS)
        )
    )


def _extract_value_features(chunks: DataFrame, places: DataFrame) -> DataFrame:
    """Return the ``count`` and features of each distinct value in each column.

    Values with the same ``identity`` hash differ only in case, whitespace or place qualifiers.
    """
    cells = explode_records(chunks, "file_id").selectExpr(
        "file_id", "posexplode(cells) AS (at, text)"
    )
    values = (
        cells.dropna().groupBy("file_id", expr("at + 1 AS column_no"), "text").count()
    )
    values = compute_once(
        values, {"figure": number("text"), "words": lower(squeeze("text"))}
    )
    names = when(isnull("figure"), _base_place_names(["text"] * len(LEVELS)))
    keys = [f"{depth} || names[{depth}]" for depth in range(len(LEVELS))]
    level_filters = [f"startswith(key, '{depth}')" for depth in range(len(LEVELS))]
    values = stage(values.withColumn("names", names))
    values = Lookup(places, level_filters).probe(values, keys, "levels", level_filters)
    shortest_name = (
        "array_min(transform(names, name -> (length(name), name AS text))).text"
    )
    return values.selectExpr(
        *COLUMN_KEY,
        "count",
        "figure IS NOT NULL AS is_figure",
        f"xxhash64(coalesce({shortest_name}, words)) AS identity",
        *(f"{feature_sql} AS {kind}" for kind, feature_sql in _FEATURES.items()),
    )


def _profile_columns(chunks: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per column, ``kind`` and ``trait``, with the ``share`` of matching cells."""
    values = checkpoint(_extract_value_features(chunks, places))
    column_stats = GroupSummary(
        values.groupBy(*COLUMN_KEY).agg(
            expr(f"count(*) AS {GROUP_ROWS}"),
            expr("sum(count) AS filled_cells"),
            expr("2 * sum(if(is_figure, count, 0)) > sum(count) AS is_numeric"),
        ),
        COLUMN_KEY,
    )
    # Relative frequency distinguishes districts from villages, even for unseen names.
    frequency_bin = (
        "least(count, 2) || ' ' || least(floor(2 * log2(filled_cells / count)), 8)"
    )
    value_counts = column_stats.onto(
        values.groupBy(*COLUMN_KEY, "identity").agg(expr("sum(count) AS count"))
    )
    features = values.unpivot(
        [*COLUMN_KEY, "count"], list(_FEATURES), "kind", "trait"
    ).dropna()
    features = features.union(
        value_counts.selectExpr(*COLUMN_KEY, "count", "'spread'", frequency_bin)
    )
    feature_counts = features.groupBy(*COLUMN_KEY, "kind", "trait").agg(
        expr("sum(count) AS count")
    )
    shares = column_stats.onto(feature_counts).withColumn(
        "share", expr("count / filled_cells")
    )
    # Add a constant feature to every column; its weights encode the class priors.
    prior_rows = column_stats.table.drop(GROUP_ROWS).selectExpr(
        "*", "'prior' kind", "'' trait", "1D share"
    )
    return checkpoint(shares.select(prior_rows.columns).union(prior_rows))


def _fit_weights(examples: DataFrame) -> DataFrame:
    """Compute each feature's log mean share per class, pooling rare features under a null trait."""
    class_counts = dict(
        examples.where("kind = 'prior'").groupBy("label").count().collect()
    )
    mass_cols = [f"mass{i}" for i in range(len(_CLASSES))]
    class_sums = (
        expr(f"sum(if(label = '{label}', share, 0)::decimal(20, 9)) AS {mass}")
        for label, mass in zip(_CLASSES, mass_cols)
    )
    features = examples.groupBy("kind", "trait").agg(
        count("*").alias("columns"), *class_sums
    )
    key = expr(f"array(kind, if(columns >= {_MIN_COLUMNS}, trait, NULL)) AS key")
    pooled = features.groupBy(key).agg(
        *(F.sum(mass).cast("double").alias(mass) for mass in mass_cols)
    )
    mean_share = f"({' + '.join(mass_cols)}) / {max(1, sum(class_counts.values()))}"
    log_weights = (
        (
            f"""int({_WEIGHT_UNITS} * ln(({mass} + {_SMOOTHING} * {mean_share} + 1e-12)
            / if(key[0] = 'prior', 1, {class_counts.get(label, 0) + _SMOOTHING})))"""
            if label in class_counts or label not in STANDARD_NAMES
            else "int(NULL)"
        )
        for label, mass in zip(_CLASSES, mass_cols)
    )
    return checkpoint(
        pooled.selectExpr("key", f"array({', '.join(log_weights)}) AS value")
    )


def _assign_names_greedily() -> Column:
    """Build a one-to-one map of column numbers to names, most confident candidates first."""

    def build_candidates(column: Column) -> Column:
        scores = column["scores"]
        fallback_score = array_max(
            F.slice(scores, len(STANDARD_NAMES) + 1, len(_CLASSES))
        )
        return transform(
            text_array(STANDARD_NAMES),
            lambda name, i: struct(
                (fallback_score - scores[i]).alias("doubt"),
                column["column_no"].alias("column_no"),
                name.alias("name"),
            ),
        )

    def assign_if_available(assignments: Column, candidate: Column) -> Column:
        is_assigned = map_contains_key(assignments, candidate["column_no"])
        is_assigned |= array_contains(map_values(assignments), candidate["name"])
        updated = map_concat(
            assignments, create_map(candidate["column_no"], candidate["name"])
        )
        return when(is_assigned, assignments).otherwise(updated)

    candidates = F.filter(
        flatten(transform("columns", build_candidates)), lambda x: x["doubt"] < 0
    )
    return F.aggregate(
        sort_array(candidates),
        create_map().cast("map<int, string>"),
        assign_if_available,
    )
