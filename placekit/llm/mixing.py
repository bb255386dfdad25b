"""Sample a training mixture with target weights from a tree of domains, languages and sources.

The token budget is allocated by weight from the root to the leaves. A node that cannot fill its
share contributes all its tokens, and the shortfall is redistributed to its siblings. Only what they
cannot cover is passed on to the parent's siblings. Each leaf then iterates over its documents in a
new seeded order per epoch and takes the longest prefix that fits its quota.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    when,
    xxhash64,
)

from placekit.llm.frames import stage, row_struct
from placekit.operators.lookup import GROUP_ROWS, GroupSummary


@dataclass(frozen=True)
class Level:
    """One level of the tree: a column name or SQL expression, and the weights of its values.

    Weights are relative among siblings. Null and unlisted values use the ``default`` weight. A node
    with weight 0 is never sampled.
    """

    expression: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, value: Column) -> Column:
        """Return the weight of the node with the given value."""
        cases = (
            when(value == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """Mixture config: top-down levels and a budget of ``tokens`` or, if unset, a corpus ``share``."""

    levels: Sequence[Level]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def path(self) -> Column:
        """Return the path to a document's leaf as an array with one value per level."""
        return array(*(expr(level.expression).cast("string") for level in self.levels))


class Mixture:
    """A sampling plan for a recipe and corpus. Only a few numbers per document are shuffled.

    ``tokens`` is each document's token count; null and negative values count as 0. ``identity``
    determines its position in every epoch. Rows with the same identity are counted separately but
    included or excluded together. A leaf without tokens yields no rows, and a budget larger than
    the available tokens is capped at that amount. Empty input produces empty output.

    ``budgets`` has one row per leaf: ``path``, ``documents``, ``supply`` and ``quota`` in tokens.
    """

    def __init__(
        self, documents: DataFrame, recipe: Recipe, tokens: Column, identity: Column
    ):
        self._recipe = recipe
        key_cols = (recipe.path().alias("path"), xxhash64(identity).alias("row_id"))
        self._documents = documents.select(row_struct(), *key_cols)
        token_count = greatest(tokens.cast("long"), lit(0)).alias("tokens")
        self._sizes = stage(documents.select(*key_cols, token_count))
        leaves_df = self._sizes.groupBy("path").agg(
            count("*").alias("documents"), F.sum("tokens").alias("supply")
        )
        self.budgets = stage(_with_quotas(stage(leaves_df), recipe))

    def draw(self, epoch_column: str | None = "epoch") -> DataFrame:
        """Return the sampled documents with all their columns, one row per document and epoch.

        If ``epoch_column`` is set, it holds the zero-based epoch, replacing any existing column.
        """
        leaves_df = self.budgets.where("quota > 0").selectExpr(
            "path",
            f"documents AS {GROUP_ROWS}",
            "quota div supply AS full_epochs",
            "quota % supply AS rest",
        )
        plan = GroupSummary(
            leaves_df.join(self._cutoffs(leaves_df), "path", "left"), ["path"]
        )
        in_partial_epoch = coalesce(self._place() < col("cutoff"), lit(False))
        num_epochs = (col("full_epochs") + in_partial_epoch.cast("int")).cast("int")
        epoch = explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1))).alias(
            "epoch"
        )
        sampled_df = plan.onto(self._documents).select("row", epoch)
        if epoch_column:
            sampled_df = sampled_df.withColumn(
                "row", col("row").withField(epoch_column, col("epoch"))
            )
        return sampled_df.select("row.*")

    def _place(self) -> Column:
        """Return a document's hash sort key for its leaf's final, partial epoch."""
        return xxhash64(lit(self._recipe.seed), "full_epochs", "row_id")

    def _cutoffs(self, leaves_df: DataFrame) -> DataFrame:
        """Return the sort key of the first document that exceeds each leaf's quota.

        To avoid sorting a whole leaf, its n documents are aggregated into about sqrt(n) key ranges.
        Only the range in which the quota is exhausted is scanned key by key.
        """
        range_bits = greatest(ceil(log2(GROUP_ROWS) / 2), lit(1))
        leaves_df = leaves_df.where("rest > 0").withColumn(
            "shift", (64 - range_bits).cast("int")
        )
        sizes_df = GroupSummary(leaves_df, ["path"]).onto(self._sizes).where("rest > 0")
        sizes_df = sizes_df.withColumn("place", self._place()).withColumn(
            "range", expr("shiftright(place, shift)")
        )
        cutoff_ranges = GroupSummary(
            _find_quota_cutoffs(sizes_df, "range"), ["path", "range"]
        )
        candidates_df = cutoff_ranges.onto(sizes_df.drop("rest")).where(
            "rest IS NOT NULL"
        )
        return _find_quota_cutoffs(candidates_df, "place").selectExpr(
            "path", "place AS cutoff"
        )


def _find_quota_cutoffs(sizes_df: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's first ``order_col`` group to overflow ``rest`` and the quota left for it."""
    totals_df = sizes_df.groupBy("path", "rest", order_col).agg(
        F.sum("tokens").alias("tokens"), count("*").alias(GROUP_ROWS)
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    totals_df = totals_df.withColumn("rest", col("rest") - prior_tokens)
    return totals_df.where("rest >= 0 AND rest < tokens").drop("tokens")


def _with_quotas(leaves_df: DataFrame, recipe: Recipe) -> DataFrame:
    weights = [
        level.weight(col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    eligible_df = leaves_df.select(
        "path",
        array(*weights).alias("weights"),
        floor(col("supply") * recipe.max_epochs).alias("capacity"),
    ).where("capacity > 0 AND array_min(weights) > 0")
    total_budget = (
        F.sum("supply") * recipe.share if recipe.tokens is None else lit(recipe.tokens)
    )
    root = F.slice("path", 1, 0).alias("node")
    budgets_df = leaves_df.groupBy(root).agg(
        total_budget.cast("double").alias("budget")
    )
    for depth in range(len(weights)):
        children_df = eligible_df.groupBy(
            F.slice("path", 1, depth).alias("node"),
            F.slice("path", 1, depth + 1).alias("child"),
        ).agg(
            F.sum("capacity").alias("capacity"),
            F.max(col("weights")[depth]).alias("weight"),
        )
        budgets_df = _allocate_quotas(children_df.join(budgets_df, "node"))
    quotas_df = budgets_df.selectExpr("node AS path", "bigint(round(budget)) AS quota")
    return leaves_df.join(quotas_df, "path", "left").fillna({"quota": 0})


def _allocate_quotas(children_df: DataFrame) -> DataFrame:
    """Split each budget by water-filling: equal tokens per unit weight, capped at capacity.

    Children saturate in order of capacity per weight. Each child yields a candidate fill level by
    assuming that exactly the preceding children are saturated. No candidate exceeds the true level
    and one equals it, so the maximum is used.
    """
    sibling_window = Window.partitionBy("node")
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), "child")
    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("child")
    )
    prior_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    fill_level = (col("budget") - prior_capacity) / F.sum("weight").over(desc_window)
    share = col("weight") * F.max("level").over(sibling_window)
    return children_df.withColumn("level", fill_level).select(
        col("child").alias("node"), least(share, col("capacity")).alias("budget")
    )
