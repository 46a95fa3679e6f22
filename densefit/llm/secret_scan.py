"""Secret detection: regex patterns for well-known formats, and token efficiency for other random strings.

A BPE vocabulary encodes natural language at about four characters per token, but random strings at only one or two.
Digests and identifiers also tokenize inefficiently without being secrets, so they are excluded from the randomness
check.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from densefit.llm.documents import annotate
from densefit.llm.vocabularies import read_vocabulary

# Secret kind -> (regex, minimum length of its last capture group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
MIN_LENGTH, RANDOM_RATIO = 20, 2.0

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Allowlist of formats that look random but are not secrets: MD5 and SHA digests, integrity hashes, UUIDs and ULIDs.
KNOWN_FORMATS = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:md5|sha1|sha256|sha384|sha512)-.+"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
)
# One segment of an identifier or path: a number, or an uppercase, lowercase or camel-case word with an optional short
# numeric suffix. Longer runs of letters fall through to the characters-per-token check.
NAME_PART = re.compile(
    r"\d*|(?:[A-Z]{1,19}|[a-z]{0,19}(?:[A-Z]{1,5}[a-z]{2,19})*)\d{0,4}"
)


def scan_secrets(
    documents: DataFrame,
    ranks_path: str | None = None,
    min_length: int = MIN_LENGTH,
    max_chars_per_token: float = RANDOM_RATIO,
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, ordered by start and then kind.

    Offsets are in code points and ``end`` is exclusive. Each kind in ``PATTERNS`` reports full, leftmost matches that
    don't overlap within that kind. The ``random`` kind reports runs of at least ``min_length`` base64 characters that
    are not covered by those matches, are not a known digest or identifier, and average fewer than
    ``max_chars_per_token`` characters per token with the tiktoken ranks at ``ranks_path``.

    Null or empty texts have no secrets. Each text is scanned in full by a single task, regardless of length. Rows are
    scanned independently, so duplicate rows are preserved and get identical results.
    """
    scanner = _Scanner(ranks_path, min_length, max_chars_per_token)
    return annotate(
        documents,
        "secrets array<struct<kind: string, start: int, end: int>>",
        scanner.scan,
    )


def redact_secrets(
    documents: DataFrame,
    mask: str = "[SECRET]",
    length_col: str | None = None,
    **options,
) -> DataFrame:
    """Replace each secret with ``mask``, detecting secrets as :func:`scan_secrets` does with the same options.

    Overlapping secrets are replaced by a single mask. If given, ``length_col`` is updated for redacted rows. All other
    columns and rows, including those with null text, are unchanged.
    """
    nested_df = documents.select(struct("*").alias("row"), "text")
    scanner = _Scanner(**options)
    scanned_df = annotate(
        nested_df, "masked string", partial(scanner.redact, mask=mask)
    )
    row = col("row").withField("text", coalesce("masked", "text"))
    if length_col:
        row = row.withField(
            length_col, coalesce(length("masked"), col("row")[length_col])
        )
    return scanned_df.select(row.alias("row")).select("row.*")


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


class _Scanner:
    def __init__(
        self,
        ranks_path: str | None = None,
        min_length: int = MIN_LENGTH,
        max_chars_per_token: float = RANDOM_RATIO,
    ):
        lines = read_vocabulary(ranks_path, "byte_bpe_50k.tiktoken").splitlines()
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.candidate = rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
        self.max_chars_per_token = max_chars_per_token
        self.encoding = None

    def scan(self, texts: pa.Array) -> list[list]:
        secrets = [[] for _ in range(len(texts))]
        for kind, (pattern, min_len) in PATTERNS.items():
            for row, matches in _matches_by_row(texts, pattern):
                secrets[row] += [
                    (kind, *match.span())
                    for match in matches
                    if len(match[match.lastindex]) >= min_len
                ]
        for row, matches in _matches_by_row(texts, self.candidate):
            is_covered = np.zeros(len(matches[0].string), bool)
            for _, start, end in secrets[row]:
                is_covered[start:end] = True
            candidates = (
                match
                for match in matches
                if not is_covered[match.start() : match.end()].all()
            )
            secrets[row] += [
                (RANDOM_KIND, *match.span())
                for match in candidates
                if self.is_random(match[0])
            ]
        return [[sorted(spans, key=lambda span: span[1]) for spans in secrets]]

    def redact(self, texts: pa.Array, mask: str) -> list[list]:
        """Return a column of redacted texts, with ``None`` for texts that contain no secrets."""
        (secrets,) = self.scan(texts)
        return [
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in zip(texts, secrets)
            ]
        ]

    def is_random(self, candidate: str) -> bool:
        parts = re.split("[-_/+=]", candidate)
        if KNOWN_FORMATS.fullmatch(candidate) or all(map(_is_harmless_part, parts)):
            return False
        if self.encoding is None:
            self.encoding = tiktoken.Encoding(
                "ranks",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self.ranks,
                special_tokens={},
            )
        return len(candidate) < self.max_chars_per_token * len(
            self.encoding.encode_ordinary(candidate)
        )


def _is_harmless_part(part: str) -> bool:
    return bool(NAME_PART.fullmatch(part) or KNOWN_FORMATS.fullmatch(part))


def _matches_by_row(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, list[re.Match]]]:
    """Yield (row index, matches). Prefilter with Arrow so that only the few matching rows are decoded and searched."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, list(re.finditer(pattern, texts[row].as_py(), re.ASCII))
