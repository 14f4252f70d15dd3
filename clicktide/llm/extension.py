"""Seed extension: determine whether an exact match between two texts extends into a passage."""

from collections import defaultdict, deque

import numpy as np

from clicktide.llm.chaining import Match, Passage, PassageRule
from clicktide.llm.grams import WordHashes, concat_ranges

# One array per edit count, holding the number of aligned words by diagonal and seed pair.
Wavefronts = list[np.ndarray]


def extend(match: Match, text: list, source: list, rule: PassageRule) -> Passage | None:
    """Return the highest-scoring passage that contains the match, or None if none is found.

    The search is exhaustive for passages of up to ``rule.core_words`` words. The penalty for an edit
    equals the reward for a matching word, so a passage only includes dissimilar text if it would
    otherwise be too short.
    """
    backward = _find_alignment_ends(
        text[: match.at][::-1], source[: match.source_at][::-1], rule
    )
    forward = _find_alignment_ends(text[match.end :], source[match.source_end :], rule)
    best, best_score = None, float("-inf")
    for words_before, source_words_before, edits_before in backward:
        for words_after, source_words_after, edits_after in forward:
            length = words_before + match.length + words_after
            edits = edits_before + edits_after
            if length - 2 * edits <= best_score:
                break
            if length >= rule.min_words and edits <= rule.max_edits(length):
                best_score = length - 2 * edits
                source_span = (
                    match.source_at - source_words_before,
                    match.source_end + source_words_after,
                )
                best = Passage(
                    match.at - words_before,
                    match.end + words_after,
                    *source_span,
                    edits
                )
    return best


def prefilter_source_rows(
    text: np.ndarray, words: WordHashes, rows: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return a mask of the rows that contain enough words from some passage-length span of ``text``."""
    unique_hashes, inverse = np.unique(text, return_inverse=True)
    lengths = words.lengths[rows]
    source_hashes = words.hashes[
        np.repeat(words.bounds[rows], lengths) + concat_ranges(lengths)
    ]
    indices = np.searchsorted(unique_hashes[:-1], source_hashes)
    hits = unique_hashes[indices] == source_hashes
    has_word = np.zeros((len(unique_hashes), len(rows)), bool)
    has_word[indices[hits], np.repeat(np.arange(len(rows)), lengths)[hits]] = True
    has_word = has_word[inverse]
    min_span = rule.min_words - 1
    prefix_sums = np.cumsum(rule.max_edit_percent - 100 * ~has_word, axis=0)
    running_min = np.minimum.accumulate(
        np.where(has_word, prefix_sums - rule.max_edit_percent, np.inf)
    )
    return (
        has_word[min_span:] & (prefix_sums[min_span:] >= running_min[:-min_span])
    ).any(axis=0)


def prefilter_seed_pairs(
    words: WordHashes,
    pos: np.ndarray,
    source_pos: np.ndarray,
    max_edits: int,
    rule: PassageRule,
) -> np.ndarray:
    """Return a mask of the seed pairs that could lie in a core with at most ``max_edits`` edits.

    The check is vectorized over all pairs. It ignores the gap limit, which can only add false
    positives.
    """
    backward = _compute_wavefronts(
        words.hashes, pos - 1, source_pos - 1, -1, max_edits, rule.core_words
    )
    forward = _compute_wavefronts(
        words.hashes, pos, source_pos, 1, max_edits, rule.core_words
    )
    is_candidate = _can_reach_min_length(backward, forward, rule)
    if is_candidate.any():
        pos = pos[is_candidate]
        source_pos = source_pos[is_candidate]
        backward, forward = (
            [front[:, is_candidate] for front in fronts]
            for fronts in (backward, forward)
        )
        backward = _backtrack_to_match(backward, words, pos - 1, source_pos - 1, -1)
        forward = _backtrack_to_match(forward, words, pos, source_pos, 1)
        is_candidate[is_candidate] = _can_reach_min_length(backward, forward, rule)
    return is_candidate


def _find_alignment_ends(
    text: list, source: list, rule: PassageRule
) -> list[tuple[int, int, int]]:
    """Return the endpoints of prefix alignments that end on a matching word, best first.

    Each endpoint is (text words consumed, source words consumed, minimum edits). An endpoint is
    pruned once it trails the best one by more edits than a core allows.
    """
    positions_by_word = defaultdict(list)
    for source_end, word in enumerate(source, 1):
        positions_by_word[word].append(source_end)
    max_step = rule.max_gap_words + 1
    max_drop = 100 * rule.max_edits(rule.core_words)
    endpoints, best_slack = [(0, 0, 0)], 0
    recent, prev_row = deque(endpoints), {0: 0}
    for end, word in enumerate(text, 1):
        while recent and end - recent[0][0] > max_step:
            recent.popleft()
        if not recent:
            break
        row = {}
        edit_budget = (rule.max_edit_percent * end - best_slack + max_drop) // 100
        for source_end in positions_by_word.get(word, ()):
            if abs(source_end - end) > edit_budget:
                continue
            edits = prev_row.get(source_end - 1)
            if edits is None:
                edits = edit_budget + 1
                for prev_end, prev_source_end, prev_edits in recent:
                    if 0 < source_end - prev_source_end <= max_step:
                        edits = min(
                            edits,
                            prev_edits
                            + max(end - prev_end, source_end - prev_source_end)
                            - 1,
                        )
            if edits <= edit_budget:
                row[source_end] = edits
        for source_end, edits in row.items():
            endpoints.append((end, source_end, edits))
            recent.append(endpoints[-1])
            best_slack = max(best_slack, rule.max_edit_percent * end - 100 * edits)
        prev_row = row
    return sorted(endpoints, key=lambda endpoint: 2 * endpoint[2] - endpoint[0])


def _compute_wavefronts(
    hashes: np.ndarray,
    pos: np.ndarray,
    source_pos: np.ndarray,
    direction: int,
    max_edits: int,
    max_length: int,
) -> Wavefronts:
    """Extend seed pairs in one direction, computing one wavefront per edit count.

    Only the furthest-reaching point on each diagonal is kept (Ukkonen, "Algorithms for approximate
    string matching", 1985).
    """
    furthest = np.full((2 * max_edits + 3, len(pos)), -1, np.int32)
    fronts = []
    for edits in range(max_edits + 1):
        band = furthest[max_edits - edits : max_edits + edits + 3]
        front = np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2])
        text_idx = pos + direction * front
        source_idx = source_pos + direction * (
            front + np.arange(-edits, edits + 1)[:, None]
        )
        text_idx = text_idx.ravel()
        source_idx = source_idx.ravel()
        lengths = front.ravel()
        active = np.flatnonzero(
            hashes.take(text_idx, mode="clip") == hashes.take(source_idx, mode="clip")
        )
        for step in range(1, max_length + 1):
            if not len(active):
                break
            lengths[active] += 1
            word = hashes.take(text_idx[active] + direction * step, mode="clip")
            active = active[
                word == hashes.take(source_idx[active] + direction * step, mode="clip")
            ]
        band[1:-1] = front
        fronts.append(np.minimum(front, max_length))
    return fronts


def _backtrack_to_match(
    fronts: Wavefronts,
    words: WordHashes,
    pos: np.ndarray,
    source_pos: np.ndarray,
    direction: int,
) -> Wavefronts:
    """Backtrack each wavefront point along its diagonal to the last matching word."""
    max_edits = len(fronts) - 1
    max_length = fronts[-1].max()
    steps = np.arange(-max_edits, max_length + max_edits, dtype=np.int32)[:, None]

    def gather_hashes(start: np.ndarray, fill_value: int) -> np.ndarray:
        indices = start + direction * steps
        in_same_row = (
            words.rows.take(indices, mode="clip") == words.rows[start + (direction < 0)]
        )
        return np.where(
            in_same_row, words.hashes.take(indices, mode="clip"), fill_value
        )

    text = gather_hashes(pos, 0)[max_edits : max_edits + max_length]
    source = gather_hashes(source_pos, 1)
    last_match = np.zeros((max_length + 1, 2 * max_edits + 1, len(pos)), np.int32)
    for step, word in enumerate(text):
        last_match[step + 1] = np.where(
            source[step : step + 2 * max_edits + 1] == word, step + 1, last_match[step]
        )
    return [
        last_match[
            front,
            np.arange(max_edits - edits, max_edits + edits + 1)[:, None],
            np.arange(len(pos)),
        ]
        for edits, front in enumerate(fronts)
    ]


def _can_reach_min_length(
    backward: Wavefronts, forward: Wavefronts, rule: PassageRule
) -> np.ndarray:
    words_before, words_after = (
        np.array([front.max(axis=0) for front in fronts])
        for fronts in (backward, forward)
    )
    is_feasible = np.zeros(words_before.shape[1], bool)
    for edits in range(len(words_before)):
        length = (words_before[: edits + 1] + words_after[edits::-1]).max(axis=0)
        is_feasible |= (length >= rule.min_words) & (edits <= rule.max_edits(length))
    return is_feasible
