"""Tests for token budgets against worked examples, and for sampling against a per-leaf sort."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from placekit.llm import queries
from placekit.llm.mixing import Level, Mixture, Recipe
from tests.llm.support import create_df, has_clashes_intact, add_conflicting_columns

SCHEMA = "doc_id long, domain string, lang string, source string, tokens long"
MIXTURE_LEVELS = (
    Level("domain", {"web": 3, "spam": 0}),
    Level("lang"),
    Level("source"),
)


def build_mixture(documents, recipe):
    return Mixture(documents, recipe, col("tokens"), col("doc_id"))


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        # Source a has too few tokens, so its entire shortfall is reallocated to its sibling b.
        (400, {"a": 10, "b": 140, "c": 150, "d": 100, "e": 0}),
        # English has too few tokens, so its shortfall goes to the other language in its domain.
        (800, {"a": 10, "b": 200, "c": 390, "d": 200, "e": 0}),
        (1200, {"a": 10, "b": 200, "c": 500, "d": 490, "e": 0}),
        (9000, {"a": 10, "b": 200, "c": 500, "d": 1000, "e": 0}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    rows = [
        (1, "web", "en", "a", 5),
        (2, "web", "en", "b", 100),
        (3, "web", "fr", "c", 250),
        (4, None, None, "d", 500),
        (5, "spam", "en", "e", 500),
    ]
    budgets = build_mixture(
        create_df(spark, rows, SCHEMA), Recipe(MIXTURE_LEVELS, tokens, max_epochs=2)
    ).budgets
    assert {leaf.path[2]: leaf.quota for leaf in budgets.collect()} == expected


def compute_expected_quotas(supplies, budget, levels, path=()):
    """Allocate the budget by recursive weighted water-filling, capping each child at its supply."""
    if len(path) == len(levels):
        return {path: budget}
    level = levels[len(path)]
    child_supplies = Counter()
    quotas = {}
    for leaf, supply in supplies.items():
        child_supplies[leaf[len(path)]] += supply * (leaf[: len(path)] == path)
    weights = {name: level.weights.get(name, level.default) for name in +child_supplies}
    for name in sorted(weights, key=lambda name: child_supplies[name] / weights[name]):
        allocation = min(
            child_supplies[name], budget / sum(weights.values()) * weights.pop(name)
        )
        quotas |= compute_expected_quotas(supplies, allocation, levels, (*path, name))
        budget -= allocation
    return quotas


@pytest.mark.parametrize("tokens", [3000, 60_000])
def test_quotas_match_recursive_reference(spark, tokens):
    rng = random.Random(tokens)
    weights = ({name: rng.uniform(0.1, 5) for name in "abc"} for _ in range(3))
    levels = [Level(*level) for level in zip(("domain", "lang", "source"), weights)]
    supplies = {
        tuple(rng.choices("abcd", k=3)): 10 ** rng.randint(1, 4) for _ in range(50)
    }
    rows = [
        (doc_id, *leaf, supply)
        for doc_id, (leaf, supply) in enumerate(supplies.items())
    ]
    budgets = build_mixture(
        create_df(spark, rows, SCHEMA), Recipe(levels, tokens)
    ).budgets
    actual = {tuple(leaf.path): leaf.quota for leaf in budgets.collect()}
    assert actual == pytest.approx(
        compute_expected_quotas(supplies, tokens, levels), abs=3
    )


def test_each_leaf_samples_longest_prefix_within_quota(either_spark):
    rng = random.Random(0)
    leaves = [("web", "en", "hot")] * 12 + [
        ("web", None, None),
        ("books", "fr", "b"),
        (None,) * 3,
    ]
    sizes = [None, -4, 0, *range(1, 40), 700]
    rows = [(i, *rng.choice(leaves), rng.choice(sizes)) for i in range(600)]
    rows += [*rows[:20], (None, "web", "en", "hot", 9), (700, "web", "de", "blank", 0)]
    documents = add_conflicting_columns(create_df(either_spark, rows, SCHEMA))
    mixture = build_mixture(
        documents, Recipe(MIXTURE_LEVELS, share=0.8, max_epochs=2.5, seed=7)
    )
    sort_keys = [
        xxhash64(lit(7), lit(n).cast("long"), xxhash64("doc_id")) for n in range(3)
    ]
    sort_keys = dict(documents.select("doc_id", array(*sort_keys)).collect())

    expected = Counter()
    for leaf in mixture.budgets.where("quota > 0").collect():
        leaf_rows, remaining_quota = [
            row for row in rows if list(row[1:4]) == leaf.path
        ], leaf.quota
        epochs = range(-(-leaf.quota // leaf.supply))
        for epoch, _, doc_id in sorted(
            {(n, sort_keys[r[0]][n], r[0]) for r in leaf_rows for n in epochs}
        ):
            token_counts = [
                max(row[4] or 0, 0) for row in leaf_rows if row[0] == doc_id
            ]
            if (remaining_quota := remaining_quota - sum(token_counts)) < 0:
                break
            expected[doc_id, epoch] = len(token_counts)
    sampled = mixture.draw().collect()
    assert Counter((row.doc_id, row.epoch) for row in sampled) == expected
    assert {row.epoch for row in sampled} == {0, 1, 2} and all(
        map(has_clashes_intact, sampled)
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        build_mixture(create_df(spark, [], SCHEMA), Recipe(MIXTURE_LEVELS))
        .draw()
        .count()
        == 0
    )
    with pytest.raises(ValueError, match="weights"):
        replace(MIXTURE_LEVELS[0], default=-1)


def test_small_domain_is_exhausted_and_other_domains_stay_proportional(spark, medium):
    sampled = queries.source_mix(spark, medium.folder).collect()
    crawl_count = (
        queries.read_table(spark, medium.folder, "documents")
        .where("source = 'src0'")
        .count()
    )
    assert Counter(row.epoch for row in sampled if row.domain == "crawl") == {
        0: crawl_count,
        1: crawl_count,
    }
    curated_tokens, community_tokens = (
        sum(row.tokens for row in sampled if row.domain == name)
        for name in ("curated", "community")
    )
    assert curated_tokens / (curated_tokens + community_tokens) == pytest.approx(
        0.30 / 0.75, abs=0.04
    )
