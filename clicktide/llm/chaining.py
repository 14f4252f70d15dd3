"""Collinear chaining of exact matches between two texts, and word-level alignment of the chains."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

GAP_COST = 0.125
RESYNC_WORDS = 3

# (text, source) word counts that an alignment may skip to resynchronize, ordered by cost.
_RESYNC_OFFSETS = sorted(
    product(range(4), repeat=2), key=lambda skip: (max(skip), abs(skip[0] - skip[1]))
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds that define a near-duplicate passage.

    A passage has at least ``min_words`` words. Its word-level edit distance to the source is at most
    ``max_edit_percent`` percent of its length, and no gap in either text exceeds ``max_gap_words``.
    The passage and its source must share their first word and their last word.
    """

    min_words: int = 50
    max_edit_percent: int = 15
    max_gap_words: int = 12

    def max_edits(self, length):
        return self.max_edit_percent * length // 100

    @property
    def core_words(self) -> int:
        """Maximum length of a *core*, a short passage that every passage is guaranteed to contain.

        A longer passage splits into two parts of at least ``min_words`` words, and at least one of
        them stays within the edit limit.
        """
        return 2 * (self.min_words + self.max_gap_words)

    @cached_property
    def edits_by_bigrams(self) -> list[int]:
        """Maximum edits in a core, indexed by the number of bigrams it shares with its source.

        Each edit breaks at most two bigrams. The value is -1 if too few are shared for any core.
        """
        core_limits = [
            (n, self.max_edits(n)) for n in range(self.min_words, self.core_words + 1)
        ]
        return [
            max(
                (edits for n, edits in core_limits if n - 1 - 2 * edits <= num_shared),
                default=-1,
            )
            for num_shared in range(self.core_words)
        ]

    @cached_property
    def seed_words(self) -> int:
        """Length of the longest exact match guaranteed in every core, wherever its edits fall."""
        lengths = range(self.min_words, self.core_words + 1)
        return min(length // (self.max_edits(length) + 1) for length in lengths)


class Match(NamedTuple):
    """Exact match of ``length`` words starting at ``at`` in the text and ``source_at`` in the source."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        return self.at + self.length

    @property
    def source_end(self) -> int:
        return self.source_at + self.length


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxFenwickTree:
    """Fenwick tree for inclusive prefix-maximum queries. Indices are 1-based."""

    def __init__(self, size: int, default) -> None:
        self._nodes = [default] * (size + 1)

    def store(self, index: int, value) -> None:
        while index < len(self._nodes) and self._nodes[index] < value:
            self._nodes[index] = value
            index += index & -index

    def up_to(self, index: int):
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index &= index - 1
        return best


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best collinear chain score and the predecessor index (or -1) for each match.

    A chain's score is its number of matched words minus ``GAP_COST`` per gap word in either text.
    The gap cost separates into one term for each of the two adjacent matches. A single sweep over
    the text, with completed matches in a Fenwick tree keyed by source end position, therefore finds
    each best predecessor in logarithmic time (Abouelhoda and Ohlebusch, "Chaining algorithms for
    multiple genome comparison", 2005).
    """
    endpoints = {
        pos for match in matches for pos in (match.source_at, match.source_end)
    }
    rank_by_pos = {pos: rank for rank, pos in enumerate(sorted(endpoints), 1)}
    tree = PrefixMaxFenwickTree(len(rank_by_pos), (float("-inf"), -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)

    events = [(match.at, True, index) for index, match in enumerate(matches)]
    events += [(match.end, False, index) for index, match in enumerate(matches)]
    for _, is_start, index in sorted(events):
        match = matches[index]
        if is_start:
            adjusted_score, best_index = tree.up_to(rank_by_pos[match.source_at])
            gain = adjusted_score - GAP_COST * (match.at + match.source_at)
            scores[index] = match.length + max(gain, 0)
            predecessors[index] = best_index if gain > 0 else -1
        else:
            adjusted_score = scores[index] + GAP_COST * (match.end + match.source_end)
            tree.store(rank_by_pos[match.source_end], (adjusted_score, index))
    return scores, predecessors


def extract_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, highest score first."""
    scores, predecessors = score_chains(matches)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chains(
    chains: Sequence[list[Match]], text: list, source: list, rule: PassageRule
) -> Iterator[Passage]:
    """Align each chain that is not already covered by earlier passages.

    Highly repetitive text produces a chain at every repetition. Chains that start in covered text
    are therefore tried in reverse order, so that the last one covers the others.
    """
    chains = sorted(chains, key=lambda chain: chain[0].at)
    covered = bytearray(len(text))
    covered_end = -1
    num_processed = 0
    while num_processed < len(chains):
        num_started = max(
            bisect_right(chains, covered_end, key=lambda chain: chain[0].at),
            num_processed + 1,
        )
        for chain in reversed(chains[num_processed:num_started]):
            if (
                0
                in covered[
                    chain[0].at : max(chain[-1].end, chain[0].at + rule.min_words)
                ]
            ):
                for passage in align_chain(chain, text, source, rule):
                    covered[passage.start : passage.end] = b"\1" * (
                        passage.end - passage.start
                    )
                    covered_end = max(covered_end, passage.end)
                    yield passage
        num_processed = num_started


def align_chain(
    chain: Sequence[Match], text: list, source: list, rule: PassageRule
) -> Iterator[Passage]:
    """Align two word lists along a chain and yield the segments that qualify as passages.

    An alignment with too many edits is repeatedly split at its costliest gap until its segments
    either qualify or become too short.
    """
    runs = _extend_matches(chain, text, source)
    infinite_cost = float("inf")
    gap_costs = [
        (
            infinite_cost
            if max(next_run.at - run.end, next_run.source_at - run.source_end)
            > rule.max_gap_words
            else edit_distance(
                text[run.end : next_run.at], source[run.source_end : next_run.source_at]
            )
        )
        for run, next_run in pairwise(runs)
    ]
    segments = [(0, len(runs) - 1)] if runs else []
    while segments:
        first, last = segments.pop()
        head = runs[first]
        tail = runs[last]
        edits = sum(gap_costs[first:last])
        if tail.end - head.at < rule.min_words:
            continue
        if 100 * edits <= rule.max_edit_percent * (tail.end - head.at):
            yield Passage(head.at, tail.end, head.source_at, tail.source_end, edits)
        else:
            split = max(
                range(first, last),
                key=lambda i: (gap_costs[i], -abs(2 * i - first - last)),
            )
            segments += [(split + 1, last), (first, split)]


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def _extend_matches(chain: Sequence[Match], text: list, source: list) -> list[Match]:
    """Verify each match in a chain and add the runs of matching words before and after it."""
    runs, prev_end = [], (0, 0)
    for match in chain:
        overlap = max(prev_end[0] - match.at, prev_end[1] - match.source_at, 0)
        match = Match(
            match.at + overlap, match.source_at + overlap, match.length - overlap
        )
        if match.length <= 0 or match.end > len(text):
            continue
        if text[match.at : match.end] != source[match.source_at : match.source_end]:
            continue
        backward = (
            range(prev_end[0], match.at)[::-1],
            range(prev_end[1], match.source_at)[::-1],
        )
        forward = range(match.end, len(text)), range(match.source_end, len(source))
        runs += [
            *reversed(_extend_greedily(text, source, *backward)),
            match,
            *_extend_greedily(text, source, *forward),
        ]
        prev_end = runs[-1].end, runs[-1].source_end
    return runs


def _extend_greedily(
    text: list, source: list, text_range: range, source_range: range
) -> list[Match]:
    """Greedily collect runs of matching words along two position ranges, skipping small edits."""
    runs = []
    while True:
        for skip, source_skip in _RESYNC_OFFSETS:
            text_rest = text_range[skip:]
            source_rest = source_range[source_skip:]
            length = 0
            for pos, source_pos in zip(text_rest, source_rest):
                if text[pos] != source[source_pos]:
                    break
                length += 1
            if length >= (RESYNC_WORDS if skip or source_skip else 1):
                break
        else:
            return runs
        runs.append(
            Match(
                min(text_rest[0], text_rest[length - 1]),
                min(source_rest[0], source_rest[length - 1]),
                length,
            )
        )
        text_range = text_rest[length:]
        source_range = source_rest[length:]
