"""Helpers that build small synthetic corpora for the corpus operator tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "node",
    "bucket",
    "salt",
    "digest",
    "first",
    "path",
    "place",
    "kept",
    "lines",
    "length",
    "score",
    "shard",
    "block",
    "document",
    "draw",
    "count",
    "part",
    "a.b",
)


def create_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame via Arrow so Spark can rescan it without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def add_conflicting_columns(rows):
    missing_columns = (name for name in CONFLICTING_COLUMNS if name not in rows.columns)
    return rows.select("*", *(lit(name).alias(name) for name in missing_columns))


def has_clashes_intact(row):
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
