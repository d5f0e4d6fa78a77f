"""Detect license texts and notices in documents using patience alignment. No shuffle is required.

Word counts give an upper bound on the template coverage of a text or window. Only windows that could reach the
minimum coverage are aligned, so most documents need just one word-count pass.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallymill.llm.alignment import align
from tallymill.llm.chunks import apply_chunked_udf
from tallymill.llm.license_templates import TEMPLATES, LicenseTemplate
from tallymill.llm.ragged import RaggedArray, lengths_to_offsets
from tallymill.llm.words import (
    UTF8_LEAD_BYTES,
    Words,
    byte_set,
    find_words,
    in_byte_set,
)

MATCHES_TYPE = "array<struct<license: string, coverage: double, n_aligned: int, start: int, end: int>>"

_ASCII_WORD = byte_set(rb"[a-z0-9]")


def find_licenses(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> Column:
    """Scan the full text and return an array of license matches, best first.

    Words are case-insensitive runs of ASCII letters and digits. A template matches if all its keywords, and at least
    ``min_coverage`` of its words, align within a window twice its length. Matches are ranked by aligned minus missing
    words, then by template order. Overlaps are resolved in favour of the higher score, then the tighter alignment.
    Spurious matches assembled from the words of adjacent verbatim notices are discarded.

    The best remaining match for each template is returned (the earliest on ties), with its ``n_aligned`` word count
    and character span from ``start`` (inclusive) to ``end`` (exclusive). Null and empty texts have no matches.
    """
    return apply_chunked_udf(
        _LicenseScanner(templates, min_coverage).scan, text, MATCHES_TYPE
    )


class _LicenseMatch(NamedTuple):
    template: int
    n_aligned: int
    n_missing: int
    first_word: int
    last_word: int

    @property
    def score(self) -> int:
        return self.n_aligned - self.n_missing

    @property
    def span(self) -> slice:
        return slice(self.first_word, self.last_word + 1)

    @property
    def n_inserted(self) -> int:
        return self.last_word - self.first_word + 1 - self.n_aligned


class _LicenseScanner:
    """Matches texts to templates using word ids from the template vocabulary. Out-of-vocabulary words share one id."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        encoded_templates, self._vocabulary = _split_words(
            pa.array([template.text for template in templates], pa.string())
        ).numbered()
        if (
            not 0 < min_coverage <= 1
            or not templates
            or not encoded_templates.lengths.all()
        ):
            raise ValueError(
                "min_coverage must be above 0 and at most 1, and there must be templates, all with words"
            )
        keyword_ids = self._ids(
            _split_words(pa.array([template.key_words for template in templates]))
        )
        self._licenses = [template.license for template in templates]
        self._wordings = [row.tolist() for row in encoded_templates.rows()]
        self._key_words = [set(row.tolist()) for row in keyword_ids.rows()]
        self._counts = np.array([self._count(row) for row in encoded_templates.rows()])
        self._needed = np.ceil((min_coverage * encoded_templates.lengths).round(9))

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        words = _split_words(texts)
        text_starts = RaggedArray.of_bytes(texts).offsets

        def match_to_dict(row: int, match: _LicenseMatch) -> dict:
            byte_span = (
                words.starts[words.offsets[row] + match.first_word],
                words.ends[words.offsets[row] + match.last_word],
            )
            start, end = (
                in_byte_set(
                    words.data[text_starts[row] : offset], UTF8_LEAD_BYTES
                ).sum()
                for offset in byte_span
            )
            name = self._licenses[match.template]
            coverage = match.n_aligned / len(self._wordings[match.template])
            return {
                "license": name,
                "coverage": coverage,
                "n_aligned": match.n_aligned,
                "start": start,
                "end": end,
            }

        matches_by_row = map(self._matches, self._ids(words).rows())
        return [
            [match_to_dict(row, match) for match in matches]
            for row, matches in enumerate(matches_by_row)
        ]

    def _ids(self, words: Words) -> RaggedArray:
        local_ids, distinct_words = words.numbered()
        vocabulary_ids = (
            pc.index_in(distinct_words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        return RaggedArray(vocabulary_ids[local_ids.values], local_ids.offsets)

    def _count(self, word_ids: np.ndarray) -> np.ndarray:
        return np.bincount(word_ids, minlength=len(self._vocabulary) + 1)

    def _matches(self, word_ids: np.ndarray) -> list[_LicenseMatch]:
        candidate_templates = np.flatnonzero(
            np.minimum(self._counts, self._count(word_ids)).sum(axis=1) >= self._needed
        )
        candidate_matches = {
            match
            for template in candidate_templates
            for match in self._places(word_ids, template)
        }
        non_overlapping = _resolve_overlaps(candidate_matches, len(word_ids))
        best_by_template: dict[int, _LicenseMatch] = {}
        for match in sorted(
            non_overlapping,
            key=lambda match: (-match.score, match.template, match.first_word),
        ):
            best_by_template.setdefault(match.template, match)
        return list(best_by_template.values())

    def _places(self, word_ids: np.ndarray, template: int) -> Iterator[_LicenseMatch]:
        """Yield candidate matches from overlapping windows. Any span up to 1.5x the template length fits in one."""
        template_words = self._wordings[template]
        word_counts = self._counts[template]
        min_aligned = self._needed[template]
        starts = np.arange(0, len(word_ids), max(len(template_words) // 2, 1))
        ends = np.minimum(starts + 2 * len(template_words), len(word_ids))
        cumulative_hits = lengths_to_offsets(word_counts[word_ids] > 0)
        has_enough_hits = cumulative_hits[ends] - cumulative_hits[starts] >= min_aligned
        for start, end in zip(starts[has_enough_hits], ends[has_enough_hits]):
            if (
                np.minimum(word_counts, self._count(word_ids[start:end])).sum()
                >= min_aligned
            ):
                window = word_ids[start:end].tolist()
                pairs = align(window, template_words)
                if len(pairs) >= min_aligned and self._key_words[template] <= {
                    template_words[j] for _, j in pairs
                }:
                    first, last = _narrow_span(window, [i for i, _ in pairs])
                    yield _LicenseMatch(
                        template,
                        len(pairs),
                        len(template_words) - len(pairs),
                        start + first,
                        start + last,
                    )


def _resolve_overlaps(
    candidates: set[_LicenseMatch], n_words: int
) -> Iterator[_LicenseMatch]:
    """Greedily select non-overlapping matches, best first.

    A candidate is always discarded if verbatim matches cover more words in its span than it aligns.
    """
    is_verbatim, is_covered = np.zeros((2, n_words), bool)
    for match in candidates:
        if match.n_missing == match.n_inserted == 0:
            is_verbatim[match.span] = True
    for match in sorted(
        candidates, key=lambda match: (-match.score, match.n_inserted, match)
    ):
        if (
            is_verbatim[match.span].sum() <= match.n_aligned
            and not is_covered[match.span].any()
        ):
            is_covered[match.span] = True
            yield match


def _narrow_span(word_ids: list[int], aligned_positions: list[int]) -> tuple[int, int]:
    """Shrink an alignment's span while keeping the same words in order, to avoid overlapping adjacent matches."""
    first = aligned_positions[-1] + 1
    for position in reversed(aligned_positions):
        first = next(
            i for i in range(first - 1, -1, -1) if word_ids[i] == word_ids[position]
        )
    last = first - 1
    for position in aligned_positions:
        last = word_ids.index(word_ids[position], last + 1)
    return first, last


def _split_words(texts: pa.Array) -> Words:
    return find_words(RaggedArray.of_bytes(pc.ascii_lower(texts)), _ASCII_WORD)
