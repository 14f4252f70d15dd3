"""Detect license statements using conditional compression.

Candidate blocks are built from the words around license keywords. Each block is compressed with
every template as a raw zstandard dictionary, and compresses best with the templates it contains.
Compression cannot distinguish "version 2" from "version 3", so a word-level diff against the top
candidates determines the final match. The scan runs in a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from clicktide.llm.documents import select_valid_text
from clicktide.llm.license_templates import TEMPLATES, LicenseTemplate
from clicktide.llm.tasks import Batches, BoundedCache, arrow_schema, map_batches

EXACT = "exact"
VARIANT = "variant"
ALTERED = "altered"

# Keyword prefixes. A license statement must contain at least one.
KEYWORD_PATTERN = "licen[cs]|copyright|rights|permission|redistribut|warrant|liab|damage|software|domain"
# Words that identify a license or mark a sentence as a license grant.
LICENSE_NAME_WORDS = frozenset(
    "mit isc bsd apache mozilla mpl gnu gpl lgpl agpl lesser affero later cc cc0 nc nd sa commons "
    "noncommercial noderivatives sharealike unlicense unencumbered spdx under all reserved".split()
)
NEGATIONS = frozenset("not no never neither nor non except without".split())
CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "https": "http"}

BLOCK_MARGIN = 30
MAX_KEYWORD_DISTANCE = 60
MAX_CANDIDATE_TEMPLATES = 6
LONG_TEMPLATE_WORDS = 25

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
_FINDING_SCHEMA = (
    "struct<license: string, start: long, end: long, wording: string, differences: array<string>, "
    "bytes_saved: long>"
)
_RESULT_SCHEMA = (
    f"doc_id long, licenses array<string>, findings array<{_FINDING_SCHEMA}>"
)


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    wording: str
    differences: list[str]
    bytes_saved: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` and the supporting ``findings`` for each row.

    A finding contains the ``license``, ``start`` and ``end`` offsets in code points, the
    ``bytes_saved`` by its template, the ``differences`` from that template (``-`` missing, ``+``
    added), and the match type in ``wording``: ``exact``, ``variant`` if the differences are
    harmless, or ``altered`` if they affect a license name, version or negation. Altered findings
    need manual review and are excluded from ``licenses``.

    Matching ignores case, punctuation and line breaks. Every template must contain a word whose
    prefix matches the ``cues`` regex. Ties go to the first template. Null and empty texts have no
    findings. Rows are scanned independently, including duplicates and rows with a null ``doc_id``.
    """
    scan = partial(_scan, tuple(templates), cues, arrow_schema(_RESULT_SCHEMA))
    return map_batches(select_valid_text(docs), scan, _RESULT_SCHEMA)


def _scan(
    templates: Sequence[LicenseTemplate], cues: str, schema: pa.Schema, batches: Batches
) -> Batches:
    scanner = LicenseScanner(templates, cues)
    for batch in batches:
        has_keyword = pc.match_substring_regex(
            batch["text"], cues, ignore_case=True
        ).to_pylist()
        findings = [
            scanner.scan(text.as_py()) if hit else []
            for text, hit in zip(batch["text"], has_keyword)
        ]
        licenses = [
            sorted({f.license for f in doc_findings if f.wording != ALTERED})
            for doc_findings in findings
        ]
        yield pa.record_batch([batch["doc_id"], licenses, findings], schema=schema)


class LicenseScanner:
    """Scans text with one compressor per template, caching the results for recent blocks."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        cues: str = KEYWORD_PATTERN,
    ) -> None:
        self._licenses = [template.license for template in templates]
        self._wordings = [
            _normalize_words(_WORD_PATTERN.findall(template.text))
            for template in templates
        ]
        self._is_cue = re.compile(cues).match
        self._plain = _build_compressor(None)
        self._primed = [
            _build_compressor(template_words) for template_words in self._wordings
        ]
        self._own_savings = [
            max(
                _compressed_size(self._plain, template_words)
                - _compressed_size(compressor, template_words),
                1,
            )
            for template_words, compressor in zip(self._wordings, self._primed)
        ]
        self._stride = 2 * max(map(len, self._wordings), default=1)
        self._known = BoundedCache(self._findings_in, 2000)

    def scan(self, text: str) -> list[Finding]:
        """Return the license statements in a text, in order, with offsets in code points."""
        tokens = list(_WORD_PATTERN.finditer(text))
        words = _normalize_words(token[0] for token in tokens)
        findings = []
        last_end = 0
        for start, end in self._regions(words):
            # Scan long regions in overlapping blocks. Each block only reports findings that start
            # in its first half.
            for position in range(start, end, self._stride):
                block_start = max(position, last_end)
                for finding in self._known[
                    words[block_start : min(position + 2 * self._stride, end)]
                ]:
                    if block_start + finding.start < position + self._stride:
                        last_end = block_start + finding.end
                        span = (
                            tokens[block_start + finding.start].start(),
                            tokens[last_end - 1].end(),
                        )
                        findings.append(finding._replace(start=span[0], end=span[1]))
        return findings

    def winners(self, block: Sequence[str]) -> dict[int, int]:
        """Return a mapping of index to bytes saved for the templates that compress a block best.

        Templates are ranked both by absolute savings, which favours long templates, and relative to
        the savings on their own text, so a one-line notice can still rank high in a long block.
        """
        baseline_size = _compressed_size(self._plain, block)
        savings = [
            baseline_size - _compressed_size(compressor, block)
            for compressor in self._primed
        ]
        candidates = [
            index for index, bytes_saved in enumerate(savings) if bytes_saved > 0
        ]
        by_bytes = sorted(candidates, key=lambda i: -savings[i])
        by_ratio = sorted(candidates, key=lambda i: -savings[i] / self._own_savings[i])
        return {
            i: savings[i]
            for i in sorted(
                {
                    *by_bytes[:MAX_CANDIDATE_TEMPLATES],
                    *by_ratio[:MAX_CANDIDATE_TEMPLATES],
                }
            )
        }

    def _regions(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        positions = [
            position for position, word in enumerate(words) if self._is_cue(word)
        ]
        group_start = 0
        for next_index, position in enumerate(positions, 1):
            if (
                next_index == len(positions)
                or positions[next_index] - position > MAX_KEYWORD_DISTANCE
            ):
                yield max(positions[group_start] - BLOCK_MARGIN, 0), min(
                    position + BLOCK_MARGIN + 1, len(words)
                )
                group_start = next_index

    def _findings_in(self, block: tuple[str, ...]) -> list[Finding]:
        """Find the best template match in a block, then repeat on the words before and after it."""
        findings, pending_spans = [], [(0, len(block))]
        while pending_spans:
            start, end = pending_spans.pop()
            segment = block[start:end]
            if not any(map(self._is_cue, segment)):
                continue
            match_results = (
                _match_template(
                    self._licenses[index], self._wordings[index], segment, bytes_saved
                )
                for index, bytes_saved in self.winners(segment).items()
            )
            if matches := list(filter(None, match_results)):
                _, best = max(matches, key=lambda candidate: candidate[0])
                findings.append(
                    best._replace(start=start + best.start, end=start + best.end)
                )
                pending_spans += [(start, start + best.start), (start + best.end, end)]
        return sorted(findings, key=lambda finding: finding.start)


def _normalize_words(words) -> tuple[str, ...]:
    return tuple(CANONICAL_SPELLINGS.get(word, word) for word in map(str.lower, words))


def _build_compressor(template_words: Sequence[str] | None) -> zstandard.ZstdCompressor:
    if not template_words:
        return zstandard.ZstdCompressor(level=6)
    # Pad the content because zstandard does not index the last bytes of a dictionary.
    content = f" {' '.join(template_words)} ".encode() + bytes(8)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=dictionary)


def _compressed_size(compressor: zstandard.ZstdCompressor, words: Sequence[str]) -> int:
    return len(compressor.compress(f" {' '.join(words)} ".encode()))


def _match_template(
    license_id: str,
    template_words: Sequence[str],
    block: Sequence[str],
    bytes_saved: int,
) -> tuple[tuple, Finding] | None:
    """Align a template with a block. Return ``(score, finding)``, or None if too little matches."""
    start, end = _locate_template_span(template_words, block)
    span_words = block[start:end]
    n_matched, differences, is_altered = 0, [], False
    for tag, i1, i2, j1, j2 in SequenceMatcher(
        None, template_words, span_words, autojunk=False
    ).get_opcodes():
        if tag == "equal":
            n_matched += i2 - i1
            continue
        missing, added = template_words[i1:i2], span_words[j1:j2]
        differences += [
            sign + " ".join(run) for sign, run in (("-", missing), ("+", added)) if run
        ]
        is_altered |= any(
            word in LICENSE_NAME_WORDS or word in NEGATIONS
            for word in (*missing, *added)
        )
        is_altered |= any(word[0].isdigit() for word in missing)

    min_coverage = (
        0.8 if is_altered or len(template_words) >= LONG_TEMPLATE_WORDS else 0.6
    )
    if (
        n_matched < min_coverage * len(template_words)
        or 2 * n_matched < len(span_words)
        or not n_matched
    ):
        return None
    if leading_negations := NEGATIONS.intersection(block[max(start - 2, 0) : start]) & {
        "not",
        "never",
    }:
        differences = [f"+{min(leading_negations)}", *differences]
        is_altered = True
    match_type = ALTERED if is_altered else VARIANT if differences else EXACT
    score = 3 * n_matched - len(template_words) - len(span_words), not is_altered
    return score, Finding(license_id, start, end, match_type, differences, bytes_saved)


def _locate_template_span(
    template_words: Sequence[str], block: Sequence[str]
) -> tuple[int, int]:
    """Return the span of a block that best aligns with a template, trimming spurious matches."""
    longest = SequenceMatcher(
        None, template_words, block, autojunk=False
    ).find_longest_match()
    margin = len(template_words) // 2 + 4
    window_start = max(longest.b - longest.a - margin, 0)
    window = block[window_start : longest.b - longest.a + len(template_words) + margin]
    best, score, start, end = (0, 0, 0), 0, 0, 0
    for run in SequenceMatcher(
        None, template_words, window, autojunk=False
    ).get_matching_blocks()[:-1]:
        score -= (run.b - end) / 2
        if score <= 0:
            score, start = 0, run.b
        score, end = score + run.size, run.b + run.size
        best = max(best, (score, start, end))
    return window_start + best[1], window_start + best[2]
