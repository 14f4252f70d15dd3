"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from clicktide.llm import queries
from clicktide.llm.jaccard import (
    JaccardThreshold,
    drop_near_duplicates,
    find_near_duplicate_groups,
    prefix_signatures,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words, text_of
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force_jaccard(texts: list, similarity: JaccardThreshold) -> list[tuple]:
    n, shingle_sets = similarity.shingle_words, []
    for words in (tuple((text or "").encode().lower().split()) for text in texts):
        shingle_sets.append(
            {words[i : i + n] for i in range(max(len(words) - n, 0) + 1) if words}
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    group_ids = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        group_ids = [
            min(group_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), group_ids[i], max(len(adjacency[i]) - 1, 0))
        for i in range(len(shingle_sets))
    ]


def generate_near_duplicates(seed: int, length: int, count: int) -> list[str]:
    """Generate lightly edited copies of earlier texts, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    variants = [generate_words(seed, length)]
    while len(variants) < count:
        words = list(rng.choice(variants[:12]))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(length)
            words[pos : pos + rng.randrange(2)] = rng.choices("xy", k=rng.randrange(2))
        variants.append(words)
    return list(map(text_of, variants))


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_a_signature(percent):
    rng = random.Random(percent)
    similarity = JaccardThreshold(1, percent)
    for union_size in [*range(1, 150)] * 4:
        shingles = sorted(
            (rng.choice([2, 3, 5, 9]), rng.getrandbits(63)) for _ in range(union_size)
        )
        # Worst case: the rarest shingles are the ones the two sets do not share.
        n_unshared = union_size - similarity.least_shared(union_size)
        split_probability = rng.choice([0, 0.5])
        sides = [rng.random() < split_probability for _ in range(n_unshared)]
        signatures = []
        for side in (False, True):
            side_shingles = [
                shingle for shingle, owner in zip(shingles, sides) if owner == side
            ] + shingles[n_unshared:]
            counts, hashes = zip(*side_shingles)
            signatures.append(prefix_signatures(hashes, counts, similarity, (2, 5)))
        assert signatures[0] & signatures[1]


@pytest.mark.parametrize("count_links", [False, True])
def test_groups_match_brute_force(spark, count_links):
    long_text = generate_words(5, 20_000)
    texts = [
        *generate_near_duplicates(1, 40, 150),
        *generate_near_duplicates(2, 9, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["ONE", "a b", "A  b", "b a", "a a a a a", "a a a"]
    texts += [text_of(long_text), text_of(long_text[99:])]
    random.Random(0).shuffle(texts)
    similarity = JaccardThreshold(3, 80)
    docs = make_documents_df(spark, enumerate(texts))
    groups = find_near_duplicate_groups(
        docs, similarity, count_links, (3, 20), cell_texts=7
    )
    assert collect_sorted_rows(groups) == [
        row[: 3 + count_links] for row in brute_force_jaccard(texts, similarity)
    ]


def test_keeps_one_document_per_group(spark):
    words = generate_words(0, 104)
    expected_rows = [
        (1, text_of(words)),
        (3, text_of(words[21:])),
        (4, None),
        (5, ""),
        (None, text_of(words)),
    ]
    duplicate_rows = [(1, text_of(words)), (2, text_of(words[:84]))]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, expected_rows + duplicate_rows)
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        make_documents_df(spark, expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, shop_dir):
    groups = queries.near_duplicate_components(spark, shop_dir)
    assert assert_matches_sql(groups, shop_dir, queries.NEAR_DUPLICATE_COMPONENTS_SQL)
