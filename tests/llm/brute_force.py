"""Brute-force reference implementations of the corpus operators, computed from ``(doc_id, text)`` pairs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sliding_windows(sequence, length: int) -> list:
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def build_repeat_mask(size: int, length: int, is_repeat: list[bool]) -> list[bool]:
    mask = [False] * size
    for start in (start for start, repeat in enumerate(is_repeat) if repeat):
        mask[start : start + length] = [True] * length
    return mask


def without_repeated_bytes(rows, length: int) -> list[tuple]:
    """Remove repeated byte windows. Return (doc_id, byte count, removed byte count, removed run count, kept bytes)."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, length)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        mask = build_repeat_mask(
            len(text),
            length,
            [counts[hash(window)] > 1 for window in sliding_windows(text, length)],
        )
        deduplicated = bytes(byte for byte, removed in zip(text, mask) if not removed)
        result.append(
            (
                doc_id,
                len(text),
                sum(mask),
                sum(removed for removed, _ in groupby(mask)),
                deduplicated,
            )
        )
    return result


def without_repeated_words(rows, length: int) -> list[tuple]:
    """Remove n-grams seen under a lower doc_id. Return (doc_id, word count, removed count, space-joined kept words)."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    min_rank = {
        window: rank
        for rank, words in sorted(ranked, reverse=True)
        for window in sliding_windows(words, length)
    }
    result = []
    for (doc_id, _), (rank, words) in zip(rows, ranked):
        mask = build_repeat_mask(
            len(words),
            length,
            [min_rank[window] < rank for window in sliding_windows(words, length)],
        )
        result.append(
            (
                doc_id,
                len(words),
                sum(mask),
                " ".join(w for w, removed in zip(words, mask) if not removed),
            )
        )
    return result


def cluster_by_jaccard(rows, threshold: float = 0.8, length: int = 5) -> list[tuple]:
    """Find connected components of the Jaccard similarity graph. Return (doc_id, class_id, neighbor count) per row."""
    shingles = [
        (
            set(sliding_windows(words, min(length, len(words))))
            if (words := tuple(split_words(t)))
            else set()
        )
        for _, t in rows
    ]
    neighbors = defaultdict(set)
    for a, b in combinations(range(len(rows)), 2):
        if (overlap := len(shingles[a] & shingles[b])) and overlap / (
            len(shingles[a]) + len(shingles[b]) - overlap
        ) >= threshold:
            neighbors[a].add(b)
            neighbors[b].add(a)
    result = []
    for row_index, (doc_id, _) in enumerate(rows):
        component, frontier = set(), {row_index}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbors[member] for member in frontier)) - component
            )
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        result.append((doc_id, min(ids, default=None), len(neighbors[row_index])))
    return result


def quality_counts(text: str | None) -> tuple:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 3))
    repeat_mask = build_repeat_mask(
        len(words), 3, [counts[window] > 1 for window in sliding_windows(words, 3)]
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(repeat_mask),
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each match of a secret pattern, sorted by start offset."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def alignment_score(item, passage) -> int:
    scores = defaultdict(int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (2 if a == b else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)


def periodic_runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each periodic run, sorted by start and then period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            length = len(list(group)) + period
            if is_match and length >= max(min_words, min_repeats * period):
                segment = words[start : start + length]
                if not any(
                    segment[shift:] == segment[:-shift] for shift in range(1, period)
                ):
                    runs.append((start, length, period))
            start += length - period
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def summarize_periodic_runs(doc_id: int | None, words: list[str]) -> tuple:
    """Return doc_id, run count, the most repeated run and its exponent, and digests of the runs and collapsed text."""
    runs = periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        sha256(serialized_runs),
        sha256(collapsed(words, runs)),
    )


def phrase_counts(rows, max_words: int = 4) -> dict[str, Counter]:
    """Count word n-grams per language in ``(lang, text)`` pairs."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    sliding_windows(words, size)
                )
    return counts


def rank_collocations(rows, min_count: int, top: int) -> list[tuple]:
    """Rank collocations per language in ``(lang, text)`` pairs. Return (lang, rank, phrase, a, l, r, n, score) rows."""
    result = []
    for lang, freq in phrase_counts(rows).items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        candidates, scored = [
            words for words in freq if len(words) > 1 and freq[words] >= min_count
        ], []
        for words in candidates:
            containing = [
                other
                for other in candidates
                if other != words and words in sliding_windows(other, len(words))
            ]
            if all(100 * freq[other] < 80 * freq[words] for other in containing):
                split_counts = [
                    (freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
                ]
                scores = [
                    2_000_000 * freq[words] // sum(counts) for counts in split_counts
                ]
                scored.append(
                    (
                        " ".join(words),
                        freq[words],
                        *split_counts[scores.index(min(scores))],
                        n,
                        min(scores),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result
