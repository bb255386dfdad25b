"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from placekit.llm.components import connected_components
from placekit.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from placekit.llm.lsh_forest import Forest
from tests.llm.support import (
    create_df,
    has_clashes_intact,
    generate_text,
    add_conflicting_columns,
)


def brute_force(rows, threshold):
    def get_shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    degrees, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for left, right in combinations(shingles, 2):
        if (
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= threshold
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (id_, min(components[id_]), degrees[id_], min(components[id_]) == id_)
        for id_ in shingles
    )


def families(rng):
    """Generate chains and clusters of borderline near-duplicates, plus texts sharing a passage."""
    texts, passage = [], generate_text(rng, 40)
    for size, is_chain in ((2, False), (3, True), (25, True), (70, False)):
        words = generate_text(rng, 90).split()
        for _ in range(size):
            variant = list(words)
            variant[rng.randrange(len(words))] = f"x{len(texts)}"
            texts += [" ".join(variant)] * rng.choice([1, 1, 1, 3])
            words = variant if is_chain else words
    texts += [f"{passage} {generate_text(rng, rng.randrange(20))}" for _ in range(40)]
    texts += [generate_text(rng, 50) for _ in range(30)] + [texts[0]] * 60
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("session", "threshold", "block_texts"),
    [("spark", 0.8, 768), ("large_spark", 0.7, 8)],
)
def test_links_and_classes_match_brute_force(request, session, threshold, block_texts):
    rows = families(random.Random(0))
    documents = create_df(request.getfixturevalue(session), rows)
    actual = jaccard_classes(documents, Forest(threshold=threshold), block_texts)
    assert sorted(map(tuple, actual.collect())) == brute_force(rows, threshold)


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", 0.8), ("large_spark", 0.7)]
)
def test_skipping_connected_pairs_does_not_change_deduplication(
    request, session, threshold
):
    rows = families(random.Random(0))
    documents = create_df(request.getfixturevalue(session), rows)
    deduplicated = drop_near_duplicates(
        documents, Forest(threshold=threshold), block_texts=4
    )
    expected_ids = [
        doc_id
        for doc_id, *_, is_canonical in brute_force(rows, threshold)
        if is_canonical
    ]
    assert sorted(row.doc_id for row in deduplicated.collect()) == expected_ids


def test_edge_case_documents(spark):
    long_text = generate_text(random.Random(1), 30_000)
    other_text = generate_text(random.Random(2), 10_000)
    cases = [
        ((1, None), (1, 2, True)),
        ((2, ""), (1, 2, False)),
        ((3, " \n"), (1, 2, False)),
        ((4, "Two words"), (4, 2, True)),
        ((4, "Two words"), (4, 2, True)),
        ((None, "two\nWORDS"), (4, 2, False)),
        ((None, "on its own"), (None, 0, True)),
        ((5, long_text), (5, 1, True)),
        ((6, f"new {long_text}"), (5, 1, False)),
        ((7, f"{long_text} {other_text}"), (7, 0, True)),
        ((8, "a b c d e f g h"), (8, 1, True)),
        ((9, "a b c d e f g h i"), (8, 1, False)),
    ]
    documents = add_conflicting_columns(create_df(spark, [row for row, _ in cases]))
    expected = [(row[0], *outcome) for row, outcome in cases]
    actual = map(tuple, jaccard_classes(documents).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated = drop_near_duplicates(documents).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        1,
        4,
        5,
        7,
        8,
        None,
    ]
    assert all(map(has_clashes_intact, deduplicated))


def test_empty_input(spark):
    assert jaccard_classes(create_df(spark, [])).count() == 0


def test_choose_depths_meets_target_recall_and_shortens_skewed_trees_last():
    forest = Forest()
    balanced_depths = forest.choose_depths({(0, 5): 3, (0, 4): 3}, texts=100)
    assert max(balanced_depths) - min(
        balanced_depths
    ) == 1 and balanced_depths == forest.choose_depths({}, texts=100)
    assert (
        forest.recall([max(balanced_depths)] * forest.trees)
        < forest.target_recall
        <= forest.recall(balanced_depths)
    )
    skewed_depths = forest.choose_depths(
        {(0, depth): 10**6 for depth in range(7)}, texts=100
    )
    assert (
        skewed_depths[0] > max(skewed_depths[1:])
        and forest.recall(skewed_depths) >= forest.target_recall
    )
    with pytest.raises(ValueError, match="target recall"):
        Forest(threshold=0.1)


def test_components_too_large_for_one_task(large_spark):
    nodes = random.Random(3).sample(range(1000), 36)
    chains = [nodes[:24], nodes[24:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    edges = create_df(large_spark, edges, "node long, parent long")
    actual = dict(connected_components(edges).collect())
    assert all(
        actual.get(node, node) == min(chain) for chain in chains for node in chain
    )
