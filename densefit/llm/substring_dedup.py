"""Removal of long word sequences that an earlier document already holds, by relative Lempel-Ziv parsing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from densefit.llm.passages import RepeatRule, remove_repeats


def remove_repeated_words(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller doc_id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed byte ``spans`` and the
    ``kept`` text with whitespace preserved. Words are split on ASCII whitespace and compared without normalization.
    The corpus is partitioned into blocks that co-locate all occurrences of a sequence, and tasks factorize each
    passage against the earlier documents in its block.

    Null or empty texts have no words, and texts shorter than ``min_words`` are unchanged. Rows with the same doc_id,
    including duplicate rows, are never deduplicated against each other, and a null doc_id sorts last. Each text is
    loaded in full by a single task, regardless of length.
    """
    rule = RepeatRule(min_words, of_words=True, keep_first=True)
    deduped_df = remove_repeats(
        documents,
        rule,
        lambda passages, bounds: _factor_blocks(passages, bounds, min_words),
    )
    return deduped_df.withColumnRenamed("n_units", "n_words").withColumn(
        "kept", col("kept").cast("string")
    )


class ReferenceBlock:
    """Incremental suffix automaton over reference word sequences. Each path from state 0 matches a substring."""

    def __init__(self):
        self.edges: list[dict] = [{}]
        self.links, self.lengths, self.last = [-1], [0], 0

    def add(self, words: list[bytes]) -> None:
        """Append a sequence, followed by a separator that prevents matches from spanning sequences."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        last = self.last
        for word in (*words, None):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (next_state := edges[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[next_state] == lengths[state] + 1:
                links[last] = next_state
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            links[next_state] = links[last] = clone
            while state >= 0 and edges[state][word] == next_state:
                edges[state][word] = clone
                state = links[state]
        self.last = last

    def factors(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield greedy RLZ factors as (start, end, final state). A word not in the block yields an empty factor."""
        edges, start = self.edges, 0
        while start < len(words):
            end, state = start, 0
            while end < len(words) and (next_state := edges[state].get(words[end])):
                end, state = end + 1, next_state
            yield start, end, state
            start = max(end, start + 1)

    def long_matches(
        self, words: list[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield word ranges that together cover every sequence of ``min_words`` words also found in the block.

        The greedy parse can split such a sequence across two factors but never three: the remainder is itself a match,
        so the next factor covers it. Each boundary is therefore checked with successively shorter suffixes of the
        preceding factor.
        """
        edges = self.edges
        links = self.links
        lengths = self.lengths
        for (start, end, state), (_, next_end, _) in pairwise(
            [*self.factors(words), (0, 0, 0)]
        ):
            if end - start >= min_words:
                yield start, end
            if start == end:
                continue
            for position in range(end, next_end):
                while words[position] not in edges[state]:
                    state = links[state]
                    start = position - lengths[state]
                if start >= end or next_end - start < min_words:
                    break
                state = edges[state][words[position]]
                if position + 1 - start >= min_words:
                    yield start, position + 1


def _factor_blocks(
    passages: pa.RecordBatch, bounds: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and byte ranges of passages with a match of at least ``min_words`` words.

    A single range from the first match to the last is enough because all windows in a passage overlap.
    """
    row_ids = passages["row_id"].to_pylist()
    texts = passages["text"].to_pylist()
    spans = []
    for start, end in pairwise(bounds.tolist()):
        block, passage_words = ReferenceBlock(), {}
        for _, indices in groupby(
            sorted(range(start, end), key=row_ids.__getitem__), row_ids.__getitem__
        ):
            for words in passage_words.values():
                block.add(words)
            has_reference = bool(passage_words)
            passage_words = {index: texts[index].split() for index in indices}
            for index, words in passage_words.items():
                if has_reference and (
                    matches := list(block.long_matches(words, min_words))
                ):
                    spans.append(
                        (
                            index,
                            *_byte_range(
                                texts[index], matches[0][0], len(words) - matches[-1][1]
                            ),
                        )
                    )
    return tuple(np.array(spans, np.int64).reshape(-1, 3).T)


def _byte_range(text: bytes, words_before: int, words_after: int) -> tuple[int, int]:
    return len(text) - len(text.split(None, words_before)[-1]), len(
        text.rsplit(None, words_after)[0]
    )
