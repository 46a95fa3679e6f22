"""Detect license notices using MinHash LSH over sliding windows, then verify the candidates by containment.

Matching ignores case and punctuation and uses two-word shingles. A notice is much shorter than its document, so
document-level signatures would never collide with it. Instead, windows of a few shingles are matched against template
windows of the same width.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from densefit.errors import ModelTooLargeError
from densefit.frames import MAX_MODEL_VALUES
from densefit.functions.hashing import scramble
from densefit.llm.documents import annotate, annotate_sequentially
from densefit.llm.license_templates import standard_templates
from densefit.llm.texts import (
    HashIndex,
    counts_to_bounds,
    equal_run_bounds,
    normalized_words,
    concat_ranges,
    row_numbers,
    row_sums,
    rows_at,
    window_hashes,
    window_starts,
)

SHINGLE_WORDS = 2
NAME_MARKUP_PATTERN = re.compile(r"\[\[(.*?)\]\]")
# Each template is indexed with the largest window width that does not exceed its shingle count.
WINDOW_WIDTHS = (10, 5, 2, 1)
BAND_ROWS = 3
# If the target recall needs more bands than this, use fewer rows per band to reach it with a smaller index.
_MANY_BANDS = 64
_WINDOW_BATCH_SIZE = 512
_NOTICES = "notices array<struct<license: string, containment: double, first_word: int, end_word: int>>"
_MATCHES = "array<struct<rank: long, negated_containment: double, license: string, length: long, first_word: long>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Add a ``notices`` column listing the license notices in each document, ordered by position.

    Each notice has a ``license``, ``containment``, ``first_word`` and exclusive ``end_word``. ``templates`` holds
    (license, text) pairs and defaults to the standard templates. A notice is a span, up to 1.5 times the length of a
    template, that contains at least ``min_containment`` of the template's shingles. The LSH bands are sized to retrieve
    any such span with probability at least ``recall``, even with words substituted, deleted or inserted.

    When notices mostly overlap, the one with the highest score (matched minus missing shingles) is kept. Ties are
    broken by highest containment, then license name, then shortest span. ``[[Double brackets]]`` mark the license name
    in a template: a notice must contain all of those words in order, with the parts of a version number adjacent.

    Null or empty text has no notices. Each text is scanned in full by a single task, regardless of length. Rows are
    scanned independently, so duplicate rows are preserved and get identical results. Templates totaling more than about
    250,000 words are processed in batches, with one pass over the texts per batch; only a single template of that
    length is rejected.
    """
    templates = standard_templates() if templates is None else templates
    scanners = _build_scanners(templates, min_containment, recall)
    first_scanner = next(scanners)
    if len(first_scanner.licenses) == len(templates):
        return annotate(documents, _NOTICES, first_scanner.scan)

    def resolve_overlaps(column: pa.Array) -> list[list]:
        return [
            [
                _resolve_overlapping_matches(tuple(match.values()) for match in row)
                for row in column.to_pylist()
            ]
        ]

    rows = documents.select(struct("*").alias("row"), "text")
    annotated = annotate_sequentially(
        rows, "matches", _MATCHES, (s.matches for s in chain([first_scanner], scanners))
    )
    annotated = annotate(annotated, _NOTICES, resolve_overlaps, source=col("matches"))
    return annotated.select(
        col("row").withField("notices", col("notices")).alias("row")
    ).select("row.*")


def bands_for_recall(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Return the minimum number of LSH bands needed to reach ``recall`` at the given Jaccard similarity."""
    return (
        1
        if similarity == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
    )


def _build_scanners(
    templates: Sequence[tuple[str, str]], min_containment: float, recall: float
) -> Iterator[_Scanner]:
    """Yield scanners covering all templates, halving each batch until its index is small enough to send to tasks."""
    pending = [templates]
    while pending:
        batch = pending.pop()
        try:
            scanner = _Scanner(batch, min_containment, recall)
        except ModelTooLargeError:
            if len(batch) == 1:
                raise
            pending += [batch[len(batch) // 2 :], batch[: len(batch) // 2]]
        else:
            yield scanner


def _max_notice_length(template_length: int) -> int:
    """Return the maximum number of shingles a notice may span for a template of the given length."""
    return template_length + 2 * (template_length // 4)


def _min_shared_shingles(
    template: np.ndarray, width: int, min_containment: float
) -> int:
    """Return a lower bound on the shingles that an edited copy's best window shares with a template window.

    The shingles a copy retains are separated by gaps: deleted shingles in the template and inserted ones in the text.
    A run of ``n_shared`` retained shingles fits in both windows unless either side has more than ``width - n_shared``
    gaps, and the total gap count limits how many runs can exceed that.
    """
    min_retained = max(1, math.ceil(min_containment * len(np.unique(template)) - 1e-9))
    max_gaps = (
        len(template) - min_retained,
        _max_notice_length(len(template)) - min_retained,
    )
    for n_shared in range(width, 1, -1):
        if (min_retained - 1) // (n_shared - 1) > sum(
            count // (width - n_shared + 1) for count in max_gaps
        ):
            return n_shared
    return 1


class _WindowIndex:
    """MinHash LSH index over the windows of all templates that use a given window width."""

    def __init__(
        self,
        width: int,
        templates: dict[int, np.ndarray],
        min_containment: float,
        recall: float,
    ):
        sizes = np.array(list(map(len, templates.values())))
        self.width = width
        self.least_shared = min(
            _min_shared_shingles(hashes, width, min_containment)
            for hashes in templates.values()
        )
        similarity = self.least_shared / (2 * width - self.least_shared)
        self.band_rows = BAND_ROWS
        while (
            bands := bands_for_recall(similarity, recall, self.band_rows)
        ) > _MANY_BANDS and self.band_rows > 1:
            self.band_rows -= 1
        self.salts = scramble(np.arange(bands * self.band_rows, dtype=np.uint64))

        starts, bounds = window_starts(counts_to_bounds(sizes), width)
        if 2 * len(starts) * bands > MAX_MODEL_VALUES:
            raise ModelTooLargeError(
                "a license template is too long to copy to every task"
            )
        template_ids = np.array(list(templates))[row_numbers(bounds)].repeat(bands)
        keys = np.concatenate(
            [
                keys
                for _, keys in self._band_keys(
                    np.concatenate(list(templates.values())), starts
                )
            ]
        )
        unique_idx = np.unique(keys + template_ids.view(np.uint64), return_index=True)[
            1
        ]
        self.bands = bands
        self.templates = template_ids[unique_idx]
        self.index = HashIndex(keys[unique_idx])

    def candidates(
        self,
        shingles: np.ndarray,
        known_cumsum: np.ndarray,
        bounds: np.ndarray,
        name_filter: Callable,
    ) -> Iterator[tuple]:
        """Yield the row, template ID and shingle range for each run of windows that has an LSH collision.

        Windows with too few known template shingles cannot be a copy's best window, so their signatures are skipped.
        """
        starts = np.flatnonzero(
            known_cumsum[self.width :] - known_cumsum[: -self.width]
            >= self.least_shared
        )
        for batch_starts, keys in self._band_keys(shingles, starts):
            rows = rows_at(bounds, batch_starts + self.width - 1)
            runs = equal_run_bounds(
                rows, np.cumsum(batch_starts > np.roll(batch_starts, 1) + self.width)
            )
            # Adjacent windows share most of their band keys, so deduplicate the keys before the lookup.
            key_run_ids = row_numbers(runs).repeat(self.bands)
            unique_idx = np.unique(
                keys + key_run_ids.view(np.uint64), return_index=True
            )[1]
            query_idx, entry_idx = self.index.find(keys[unique_idx])
            pairs = np.sort(
                self.templates[entry_idx] << 32 | key_run_ids[unique_idx[query_idx]]
            )
            template_ids, run = np.divmod(pairs[equal_run_bounds(pairs)[:-1]], 1 << 32)
            rows = rows[runs[run]]
            spans = (
                np.array(
                    [
                        batch_starts[runs[run]],
                        batch_starts[runs[run + 1] - 1] + self.width,
                    ]
                )
                - bounds[rows]
            )
            yield from np.vstack([rows, template_ids, spans]).T[
                name_filter(rows, template_ids)
            ].tolist()

    def _band_keys(
        self, shingles: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            positions, inverse_idx = np.unique(
                batch_starts[:, None] + np.arange(self.width), return_inverse=True
            )
            signatures = scramble(shingles[positions, None] ^ self.salts)[
                inverse_idx
            ].min(axis=1)
            yield batch_starts, scramble(signatures).reshape(-1, self.band_rows).sum(
                axis=1
            )


class _Scanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        recall: float,
    ):
        if not (0 < min_containment <= 1 and 0 < recall < 1):
            raise ValueError("need 0 < min_containment <= 1 and 0 < recall < 1")
        words = normalized_words(pa.array([text for _, text in templates], pa.string()))
        if (np.diff(words.bounds) < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        shingles = [
            window_hashes(hashes, SHINGLE_WORDS)
            for hashes in np.split(words.hashes(), words.bounds[1:])[:-1]
        ]
        self.licenses = [name for name, _ in templates]
        self.min_containment = min_containment
        self.spans = [_max_notice_length(len(template)) for template in shingles]
        self.counts = [Counter(template.tolist()) for template in shingles]
        self.sets = list(map(frozenset, self.counts))
        names = normalized_words(
            pa.array(
                [" ".join(NAME_MARKUP_PATTERN.findall(text)) for _, text in templates],
                pa.string(),
            )
        )
        self.name_words = names.hashes()
        self.name_bounds = names.bounds
        self.known_name_words = HashIndex(np.unique(self.name_words))
        is_digit = names.texts.marked(
            bytes(chr(byte) in string.digits for byte in range(256))
        )
        tokens = list(
            zip(
                self.name_words.tolist(),
                is_digit[names.starts] & np.roll(is_digit[names.ends - 1], 1),
            )
        )
        self.names = [tokens[start:end] for start, end in pairwise(names.bounds)]
        self.known = HashIndex(
            np.array(sorted(frozenset().union(*self.sets)), np.uint64)
        )

        by_width: dict[int, dict[int, np.ndarray]] = {}
        for i, template in enumerate(shingles):
            by_width.setdefault(
                next(width for width in WINDOW_WIDTHS if width <= len(template)), {}
            )[i] = template
        self.indexes = [
            _WindowIndex(width, group, min_containment, recall)
            for width, group in by_width.items()
        ]

    def scan(self, column: pa.Array) -> list[list]:
        """Return the license notices in each text, with overlaps resolved."""
        return [list(map(_resolve_overlapping_matches, *self.matches(column)))]

    def matches(self, column: pa.Array) -> list[list]:
        """Return all verified matches in each text, including overlapping ones."""
        # Pad each text so that windows can extend past its ends without crossing into another text.
        words = normalized_words(column)
        padding = max(WINDOW_WIDTHS)
        hashes = words.hashes()
        shingles = window_hashes(
            np.insert(hashes, np.repeat(words.bounds, padding), 0), SHINGLE_WORDS
        )
        bounds = words.bounds + padding * np.arange(1, len(column) + 2)
        known_cumsum = counts_to_bounds(
            np.bincount(self.known.find(shingles)[0], minlength=len(shingles))
        )

        hits = self.known_name_words.find(hashes)[0]
        name_index = HashIndex(
            np.unique(
                hashes[hits] + scramble(rows_at(words.bounds, hits).view(np.uint64))
            )
        )

        def has_all_name_words(rows: np.ndarray, templates: np.ndarray) -> np.ndarray:
            """Check whether each text contains every word of its template's license name, in any order."""
            counts = np.diff(self.name_bounds)[templates]
            required = self.name_words[
                concat_ranges(self.name_bounds[templates], counts)
            ]
            matched_idx = name_index.find(
                required + scramble(rows.view(np.uint64)).repeat(counts)
            )[0]
            return (
                row_sums(
                    np.bincount(matched_idx, minlength=len(required)),
                    counts_to_bounds(counts),
                )
                == counts
            )

        verified = [set() for _ in range(len(column))]
        for index in self.indexes:
            for row, template_id, start, end in index.candidates(
                shingles, known_cumsum, bounds, has_all_name_words
            ):
                row_words = hashes[words.bounds[row] : words.bounds[row + 1]]
                row_shingles = shingles[bounds[row] : bounds[row + 1] - padding]
                verified[row].update(
                    self._verify(row_words, row_shingles, template_id, start, end)
                )
        return [list(map(list, verified))]

    def _verify(
        self,
        words: np.ndarray,
        text: np.ndarray,
        template_id: int,
        start: int,
        end: int,
    ) -> Iterator[tuple]:
        """Yield verified matches from all spans that overlap the candidate range, with their ranking keys first."""
        expected = self.sets[template_id]
        max_length = self.spans[template_id]
        offset = max(0, start - max_length + 1)
        context = text[offset : end + max_length - 1].tolist()
        if len(expected.intersection(context)) / len(expected) < self.min_containment:
            return
        positions, shingles = zip(
            *(hit for hit in enumerate(context, offset) if hit[1] in expected)
        )
        high = 0
        for low, position in enumerate(positions):
            prev_high = high
            high = bisect_left(positions, position + max_length)
            # Skip spans that add no new hit, since their hits are a subset of the previous span's.
            if (
                high > prev_high
                and (n_matched := len(set(shingles[low:high]))) / len(expected)
                >= self.min_containment
            ):
                length, begin = _trim_span(
                    positions[low:high], shingles[low:high], self.counts[template_id]
                )
                # An inserted word may have left the end of the license name outside the span.
                margin = SHINGLE_WORDS * (n_matched < len(expected))
                if _has_name(
                    words[max(begin - margin, 0) : begin + length + margin].tolist(),
                    self.names[template_id],
                ):
                    yield len(expected) - 2 * n_matched, -n_matched / len(
                        expected
                    ), self.licenses[template_id], length, begin


def _has_name(words: list[int], name: Sequence[tuple[int, bool]]) -> bool:
    """Check that ``name`` is a subsequence of ``words``, with each flagged word adjacent to the previous one."""
    ends = [0]
    for i, (expected, must_be_adjacent) in enumerate(name):
        positions = (
            ends
            if must_be_adjacent and i
            else range(min(ends, default=len(words)), len(words))
        )
        ends = [
            position + 1
            for position in positions
            if words[position : position + 1] == [expected]
        ]
    return bool(ends)


def _trim_span(
    places: Sequence[int], shingles: Sequence[int], template_counts: Counter
) -> tuple[int, int]:
    """Return a span's length and first word index after trimming edge shingles that exceed their template count."""
    missing = Counter(shingles) & template_counts
    n_missing, low, spans = missing.total(), 0, []
    for position, shingle in zip(places, shingles):
        n_missing -= missing[shingle] > 0
        missing[shingle] -= 1
        while missing[shingles[low]] < 0:
            missing[shingles[low]] += 1
            low += 1
        if not n_missing:
            spans.append((position + SHINGLE_WORDS - places[low], places[low]))
    return min(spans)


def _resolve_overlapping_matches(matches: Iterable[tuple]) -> list[tuple]:
    notices, covered = [], set()
    for _, negated_containment, name, length, start in sorted(matches):
        end = start + length
        if 2 * len(covered.intersection(range(start, end))) < end - start:
            covered.update(range(start, end))
            notices.append((name, -negated_containment, start, end))
    return sorted(notices, key=lambda notice: notice[2])
