"""Tests for incremental token totals against a full recount."""

from collections import Counter

import pytest
import tokenizers

from placekit.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    delete_delta,
    insert_delta,
    update_delta,
)
from placekit.llm.tokenizer import Tokenizer, tokenizer_file
from placekit.sources.filesystem import FileSystem
from tests.llm.support import create_df, add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, text string"


def counts(spark, *rows):
    return create_df(
        spark, rows, "source string, lang string, tokenizer string, tokens long"
    )


def totals(ledger):
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def test_totals_for_edge_case_documents_with_two_tokenizers(spark, tmp_path):
    rows = [
        (1, "a", "en", "Hello,  world."),
        (2, "a", "en", None),
        (None, None, None, ""),
    ]
    rows += [rows[0], (3, "b", None, "très long " * 50_000)]
    paths = [
        tokenizer_file(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    ]
    spark_tokenizers = [Tokenizer(spark, path) for path in paths]
    expected = {}
    for tokenizer, reference in zip(
        spark_tokenizers, map(tokenizers.Tokenizer.from_file, paths)
    ):
        for key, doc_count in Counter(row[1:3] for row in rows).items():
            token_count = sum(
                len(reference.encode(row[3] or "")) for row in rows if row[1:3] == key
            )
            expected[*key, tokenizer.version] = (doc_count, token_count)
    ledger = TokenLedger(spark, tmp_path)
    assert totals(ledger) == {}
    ledger.commit(
        "empty",
        insert_delta(
            count_tokens(create_df(spark, [], DOCUMENT_SCHEMA), spark_tokenizers)
        ),
    )
    ledger.commit(
        "all",
        insert_delta(
            count_tokens(
                add_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)),
                spark_tokenizers,
            )
        ),
    )
    assert totals(ledger) == expected


def test_deltas_accumulate_and_commits_are_idempotent(spark, tmp_path):
    original = ("a", "en", "v1", 10)
    updated = ("a", "fr", "v1", 12)
    deleted = ("b", None, "v1", 5)
    batches = {
        7: [
            insert_delta(
                counts(spark, original, original, deleted, (None, "en", "v1", None))
            )
        ],
        3: [
            update_delta(counts(spark, original), counts(spark, updated)),
            delete_delta(counts(spark, deleted)),
        ],
    }
    applied = [
        TokenLedger(spark, tmp_path).commit(id_, *batches[id_])
        for id_ in (7, 7, 3, 7, 3)
    ]
    assert applied == [True, False, True, False, False]
    ledger = TokenLedger(spark, tmp_path)
    assert totals(ledger) == {
        original[:3]: (1, 10),
        updated[:3]: (1, 12),
        (None, "en", "v1"): (1, 0),
    }
    rollup_df = (
        ledger.rollup()
        .where("all_langs")
        .select("all_sources", "source", "documents", "tokens")
    )
    assert set(rollup_df.collect()) == {
        (False, "a", 2, 22),
        (False, None, 1, 0),
        (True, None, 3, 22),
    }
    with pytest.raises(ValueError, match="never added"):
        ledger.commit(8, delete_delta(counts(spark, deleted)))
    assert totals(TokenLedger(spark, tmp_path)) == totals(ledger)


def test_interrupted_commit_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    delta = insert_delta(counts(spark, ("a", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "create", raise_interrupted)
        TokenLedger(spark, tmp_path).commit(1, delta)
    ledger = TokenLedger(spark, tmp_path)
    assert totals(ledger) == {} and ledger.commit(1, delta)
    assert totals(ledger) == {("a", "en", "v1"): (1, 10)}
