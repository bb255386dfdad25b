"""Incrementally maintained token totals for a changing corpus.

Document and token counts are additive, so each change is a signed delta row: an insert adds a
count, a delete subtracts it, and an update does both. A commit processes only its own batch and
the small totals table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit

from placekit.llm.tokenizer import Tokenizer
from placekit.operators.frames import empty_frame, union_all
from placekit.sources.store import Output, Store

KEYS = ("source", "lang", "tokenizer")
_TOTALS = (
    "source: string, lang: string, tokenizer: string, documents: long, tokens: long"
)


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count the tokens in each document with each tokenizer.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` (its version) and ``tokens``, with one
    row per input row and tokenizer, including duplicates. A null or empty text has 0 tokens.
    Other columns are ignored, and empty input produces empty output.
    """
    text = col("text").cast("string")
    return union_all(
        [
            documents.select(
                "doc_id",
                "source",
                "lang",
                lit(tokenizer.version).alias("tokenizer"),
                tokenizer.count(text).alias("tokens"),
            )
            for tokenizer in tokenizers
        ]
    )


def insert_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that adds these counts to the totals."""
    return _signed_counts(counts, 1)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Return a delta that subtracts these counts from the totals."""
    return _signed_counts(counts, -1)


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a delta that replaces counts. A document's source or language may change."""
    return delete_delta(before).unionByName(insert_delta(after))


class TokenLedger:
    """Totals by source, language and tokenizer version, persisted in a folder.

    Concurrent writers are not supported. A null source or language forms its own group, and a
    null count is treated as 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)

    def totals(self) -> DataFrame:
        """Return the ``documents`` and ``tokens`` totals for each non-empty group."""
        totals = self._store.read("totals")
        return empty_frame(self._store.spark, _TOTALS) if totals is None else totals

    def rollup(self) -> DataFrame:
        """Return the totals plus subtotals across ``all_sources``, ``all_langs`` and both."""
        grouping_sets = [
            ["tokenizer", *keys] for keys in (KEYS[:2], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(
                (grouping("source") == 1).alias("all_sources"),
                (grouping("lang") == 1).alias("all_langs"),
                F.sum("documents").alias("documents"),
                F.sum("tokens").alias("tokens"),
            )
        )

    def commit(self, batch_id: int | str, *deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently, and return whether ``batch_id`` was new.

        The totals and the batch id are published atomically, so batches can be retried after any
        failure, in any order. A batch that subtracts more than a group contains is rejected in
        full with a ``ValueError``.
        """
        batch_ids = self._store.spark.range(1).select(
            lit(str(batch_id)).alias("batch_id")
        )
        committed_ids = self._store.read("batches")
        if committed_ids is not None:
            if not committed_ids.where(col("batch_id") == str(batch_id)).isEmpty():
                return False
            batch_ids = committed_ids.union(batch_ids)
        sums = (F.sum(column).alias(column) for column in ("documents", "tokens"))
        totals = union_all([self.totals(), *deltas]).groupBy(*KEYS).agg(*sums)
        totals = totals.where("documents != 0 OR tokens != 0")
        staged = self._store.write(Output("totals", totals, "parquet"))
        if (
            invalid_row := self._store.reread(staged)
            .where("documents <= 0 OR tokens < 0")
            .first()
        ):
            raise ValueError(
                f"batch {batch_id} deletes counts that were never added: {invalid_row}"
            )
        self._store.publish(staged, Output("batches", batch_ids.coalesce(1), "parquet"))
        return True


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(col(key).cast("string") for key in KEYS),
        lit(sign).cast("long").alias("documents"),
        (sign * coalesce(col("tokens").cast("long"), lit(0))).alias("tokens"),
    )
