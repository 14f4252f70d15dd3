"""Tests for match chaining, alignment and repeated passage removal."""

import random
from collections import defaultdict

import numpy as np
import pytest

from clicktide.llm import holders, queries
from clicktide.llm.chaining import (
    GAP_COST,
    Match,
    PassageRule,
    align_chain,
    align_chains,
    score_chains,
    edit_distance,
)
from clicktide.llm.substrings import remove_passages, find_repeated_passages
from clicktide.llm.tasks import map_batches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    load_sample_texts,
    text_of,
)
from tests.support import collect_sorted_rows

MATCH_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "edits",
)


@pytest.mark.parametrize("seed", range(5))
def test_fenwick_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(*rng.choices(range(300), k=2), rng.randint(1, 9)) for _ in range(200)
    )
    expected = []
    for m in matches:
        gains = [
            score - GAP_COST * (m.at - prev.end + m.source_at - prev.source_end)
            for prev, score in zip(matches, expected)
            if prev.end <= m.at and prev.source_end <= m.source_at
        ]
        expected.append(m.length + max([0, *gains]))
    assert score_chains(matches)[0] == expected


def test_alignment_splits_around_inserted_text():
    source = generate_words(0, 140)
    text = source[:60] + generate_words(1, 13) + source[60:]
    passages = align_chain(
        [Match(20, 20, 6), Match(100, 87, 6)], text, source, PassageRule()
    )
    assert list(passages) == [(0, 60, 0, 60, 0), (73, 153, 60, 140, 0)]
    assert edit_distance("kitten", "sitting") == 3


def test_repetitive_text_is_covered_by_few_passages():
    chains = [[Match(pos, 0, 43)] for pos in range(200 - 42)]
    passages = align_chains(chains, ["so"] * 200, ["so"] * 60, PassageRule())
    assert [passage[:2] for passage in passages] == [
        (0, 60),
        (60, 120),
        (120, 180),
        (150, 200),
    ]


def test_finds_and_removes_exact_fuzzy_and_composite_passages(spark):
    passage = generate_words(0, 120)
    composite = generate_words(1, 60)
    long_text = generate_words(2, 30_000)
    fuzzy = [
        *passage[:20],
        "new",
        *passage[20:45],
        *passage[46:80],
        "other",
        *passage[81:],
    ]
    texts = {
        1: text_of(generate_words(3, 10), passage),
        2: text_of(generate_words(4, 5), passage[:50], generate_words(5, 5)),
        3: text_of(generate_words(6, 5), passage[:49], generate_words(7, 5)),
        4: f" é🙂\n{text_of(fuzzy).upper()}\n\nend",
        5: text_of(passage[60:], ["between"], generate_words(8, 20), passage[:60]),
        6: text_of(composite[:40]),
        7: text_of(composite[20:]),
        8: text_of(composite),
        9: text_of(["first"], composite),
        10: text_of(long_text),
        11: text_of(long_text),
        12: text_of(generate_words(9, 70), generate_words(9, 70)),
    }
    rows = [
        *texts.items(),
        (2, texts[2]),
        (2, "same id"),
        (None, texts[1]),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    docs = make_documents_df(spark, rows)
    passages = find_repeated_passages(docs)
    assert collect_sorted_rows(passages, *MATCH_COLUMNS) == [
        (2, 5, 55, 1, 10, 60, 0),
        (4, 1, 121, 1, 10, 130, 3),
        (5, 0, 60, 1, 70, 130, 0),
        (5, 81, 141, 1, 10, 70, 0),
        (9, 1, 61, 8, 0, 60, 0),
        (11, 0, 30_000, 10, 0, 30_000, 0),
    ]
    remaining_texts = {
        (2, texts[2]): text_of(generate_words(4, 5), generate_words(5, 5)),
        (4, texts[4]): " é🙂\nend",
        (5, texts[5]): text_of(["between"], generate_words(8, 20)) + " ",
        (9, texts[9]): "first ",
    }
    expected = [
        (row[0], remaining_texts.get(row, row[1])) for row in rows if row[0] != 11
    ]
    assert collect_sorted_rows(remove_passages(docs, passages)) == collect_sorted_rows(
        make_documents_df(spark, expected)
    )


def test_finds_near_duplicate_when_earlier_documents_contain_its_fragments(spark):
    # The texts and their edits are synthetic.
    composite = generate_words(1, 60)
    min_length_passage = generate_words(2, 50)
    texts = {
        6: composite[:40],
        7: composite[20:],
        8: composite,
        9: [*composite[:30], "other", *composite[31:]],
        10: [*generate_words(3, 20), *min_length_passage[:49], *generate_words(4, 20)],
        11: [*generate_words(5, 20), *min_length_passage, *generate_words(6, 20)],
        12: [*generate_words(7, 20), *min_length_passage, *generate_words(8, 20)],
    }
    docs = make_documents_df(
        spark, [(doc_id, text_of(text)) for doc_id, text in texts.items()]
    )
    expected = [(9, 0, 60, 8, 0, 60, 1), (12, 20, 70, 11, 20, 70, 0)]
    assert collect_sorted_rows(find_repeated_passages(docs), *MATCH_COLUMNS) == expected


def test_finds_source_among_many_candidates_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(holders, "PIECE_WORDS", 300)
    # The texts and the edit are synthetic.
    passage = generate_words(1, 60)
    texts = {
        doc_id: passage[20:] if doc_id % 2 else passage[:40] for doc_id in range(100)
    }
    texts |= {50: passage, 100: [*passage[:30], "other", *passage[31:]]}
    docs = make_documents_df(
        spark, [(doc_id, text_of(text)) for doc_id, text in texts.items()]
    )
    assert collect_sorted_rows(find_repeated_passages(docs), *MATCH_COLUMNS) == [
        (100, 0, 60, 50, 0, 60, 1)
    ]


def brute_force_matched_positions(
    text: list[str], source: list[str], rule: PassageRule
) -> set[int]:
    """Return the positions in ``text`` covered by a passage that matches ``source``.

    Checks every pair of spans whose first and last words match, using a full edit distance table.
    """
    match_matrix = np.equal.outer(text, source)
    offsets = np.arange(len(source) + 1)
    positions = set()
    for start, source_start in np.argwhere(
        match_matrix[: max(len(text) - rule.min_words + 1, 0)]
    ):
        row = gap_costs = offsets[: len(offsets) - source_start]
        for length, is_match in enumerate(match_matrix[start:, source_start:], 1):
            row = np.append(length, np.minimum(row[:-1] + ~is_match, row[1:] + 1))
            row = np.minimum.accumulate(row - gap_costs) + gap_costs
            within_threshold = 100 * row[1:][is_match] <= rule.max_edit_percent * length
            if length >= rule.min_words and within_threshold.any():
                positions.update(range(start, start + length))
    return positions


@pytest.mark.parametrize("rule", [PassageRule(), PassageRule(max_edit_percent=25)])
def test_passages_with_scattered_edits_match_brute_force(spark, rule):
    # The texts are synthetic, with edits either evenly spaced or placed at random.
    rng, rows, expected = random.Random(0), [], {}
    for case in range(200):
        source = [f"c{case}w{pos}" for pos in range(rng.randint(50, 80))]
        edits = len(source) * rng.randint(5, rule.max_edit_percent + 2) // 100
        evenly_spaced = [len(source) * (n + 1) // (edits + 1) for n in range(edits)]
        text = list(source)
        for pos in reversed(
            evenly_spaced if case % 2 else sorted(rng.sample(range(len(source)), edits))
        ):
            text[pos : pos + 1] = rng.choice([["new"], ["new"], ["new", text[pos]], []])
        rows += [(2 * case, text_of(source)), (2 * case + 1, text_of(text))]
        if positions := brute_force_matched_positions(text, source, rule):
            expected[2 * case + 1] = positions

    covered = defaultdict(set)
    words = {doc_id: text.split() for doc_id, text in rows}
    passages = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows), rule), *MATCH_COLUMNS
    )
    for doc_id, start, end, source, source_start, source_end, edits in passages:
        pair = words[doc_id][start:end], words[source][source_start:source_end]
        assert (
            100 * edit_distance(*pair)
            <= 100 * edits
            <= rule.max_edit_percent * (end - start)
        )
        covered[doc_id].update(range(start, end))
    assert len(covered) == len(expected) > 150
    for doc_id, positions in expected.items():
        text, source = words[doc_id], f" {text_of(words[doc_id - 1])} "
        run_starts = [
            pos
            for pos in positions
            if pos + 5 in positions and f" {text_of(text[pos:][:6])} " in source
        ]
        # A passage may omit isolated matching words outside its first and last exact-match runs.
        required = (
            set(range(min(run_starts), max(run_starts) + 6)) if run_starts else set()
        )
        assert covered[doc_id] and required <= covered[doc_id] <= positions


def test_empty_input_has_no_passages(spark):
    docs = make_documents_df(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).isEmpty()


def test_query_covers_all_exact_repeats_without_false_positives(spark, shop_dir):
    words = {
        i: (text or "").encode().lower().split()
        for i, text in load_sample_texts(shop_dir).items()
    }
    covered = defaultdict(set)
    passages = collect_sorted_rows(
        queries.repeated_substrings(spark, shop_dir), *MATCH_COLUMNS
    )
    for doc_id, start, end, source, source_start, source_end, edits in passages:
        assert (
            source < doc_id and end - start >= 50 and 100 * edits <= 15 * (end - start)
        )
        if end - start < 300:
            pair = words[doc_id][start:end], words[source][source_start:source_end]
            assert edit_distance(*pair) <= edits
        covered[doc_id].update(range(start, end))

    first_seen_in = {}
    for doc_id, doc_words in sorted(words.items()):
        for pos in range(len(doc_words) - 49):
            if (
                first_seen_in.setdefault(hash(tuple(doc_words[pos : pos + 50])), doc_id)
                != doc_id
            ):
                assert covered[doc_id].issuperset(range(pos, pos + 50))
    assert passages


@pytest.fixture
def waves(monkeypatch):
    """Capture the excerpt rows shuffled in each round (wave) of a passage search."""
    recorded = []

    def record_excerpts(excerpts, *args):
        recorded.append(excerpts.collect())
        return map_batches(excerpts, *args)

    monkeypatch.setattr(holders, "map_batches", record_excerpts)
    return recorded


def test_common_phrase_in_unique_text_is_not_extracted(spark, waves):
    phrase = generate_words(0, 9)
    rows = [
        (n, text_of(generate_words(2 * n, 150), phrase, generate_words(2 * n + 1, 150)))
        for n in range(1, 40)
    ]
    assert find_repeated_passages(make_documents_df(spark, rows)).isEmpty()
    assert not any(waves)


def test_source_only_candidates_are_shuffled_once_across_multiple_rounds(
    spark, monkeypatch, waves
):
    monkeypatch.setattr(holders, "PIECE_WORDS", 300)
    monkeypatch.setattr(holders, "WAVE_WORDS", 1500, raising=False)
    # The copies and edits are synthetic. The edits leave only one six-word run intact.
    passage = generate_words(1, 54)
    edited = [
        "other" if pos % 6 == 5 and pos < 50 else word
        for pos, word in enumerate(passage)
    ]
    ids = [n * 2**56 for n in range(-50, 50)]
    rows = [
        *((doc_id, text_of(passage)) for doc_id in ids),
        (2**63 - 1, text_of(edited)),
    ]
    passages = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows)),
        "doc_id",
        "start",
        "end",
        "edits",
    )
    assert passages == [
        *((doc_id, 0, 54, 0) for doc_id in ids[1:]),
        (2**63 - 1, 0, 54, 8),
    ]
    assert (
        sorted(row.doc_id for wave in waves for row in wave if not any(row.open)) == ids
    )
    assert max(map(len, waves)) < len(ids)
