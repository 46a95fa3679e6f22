"""SentencePiece byte-pair encoding (BPE) and decoding, with token ids that match the sentencepiece library.

BPE yields the unique sequence of pieces in which every adjacent pair is compatible, meaning that running BPE on the
pair's characters reproduces the pair. The encoder therefore never runs merges over a whole text. It greedily takes the
longest piece at each position, tries shorter ones until one is compatible with the previous piece, and backtracks if
none is.
"""

from __future__ import annotations

from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import BinaryType
from sentencepiece import sentencepiece_model_pb2 as model_format

from densefit.errors import InvalidInputError
from densefit.llm.documents import LARGE_CHUNK_BYTES, annotate
from densefit.llm.texts import Texts, counts_to_bounds
from densefit.llm.vocabularies import read_vocabulary

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
CACHE_ENTRIES = 1 << 18


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text with a BPE model, adding ``n_tokens`` and ``ids``, both including the BOS and EOS tokens.

    ``ids`` is an array of ints or, if ``packed``, a binary of little-endian uint32 values. With ``decode``, the decoded
    text is also added as ``decoded``, which avoids a second round trip to the Python worker.

    A null or empty text yields only BOS and EOS. Rows are encoded independently, so duplicates are preserved and get
    identical ids. Each text is encoded in full by a single task. Only plain BPE models with byte fallback are accepted.
    """
    encoder, decoder = load_model(model_path)

    def encode_batch(texts: pa.Array) -> list:
        ids, bounds = encoder.encode(texts)
        if packed:
            column = (
                Texts(ids.view(np.uint8), 4 * bounds).cut(4 * bounds).cast(pa.binary())
            )
        else:
            column = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        return [np.diff(bounds), column] + (
            [decoder.decode(ids, bounds)] if decode else []
        )

    schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}" + (
        ", decoded string" if decode else ""
    )
    return annotate(documents, schema, encode_batch, LARGE_CHUNK_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode packed or array ``ids`` into ``decoded``. Null ``ids`` yield an empty string; an unknown id raises."""
    _, decoder = load_model(model_path)
    packed = isinstance(encoded.schema["ids"].dataType, BinaryType)

    def decode_batch(column: pa.Array) -> list:
        if packed:
            packed_ids = Texts.of(column)
            if (packed_ids.bounds % 4).any():
                raise InvalidInputError("packed ids must have four bytes each")
            return [decoder.decode(packed_ids.data.view("<i4"), packed_ids.bounds // 4)]
        ids = column.flatten().fill_null(-1).to_numpy()
        return [
            decoder.decode(ids, counts_to_bounds(column.value_lengths().to_numpy()))
        ]

    ids = coalesce("ids", lit(b"") if packed else F.array())
    return annotate(encoded, "decoded string", decode_batch, source=ids)


def load_model(path: str | None = None) -> tuple[Encoder, Decoder]:
    """Both directions of a ``.model`` file, by default ``piece_bpe_32k.model``."""
    model = model_format.ModelProto.FromString(
        read_vocabulary(path, "piece_bpe_32k.model")
    )
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model.SentencePiece
    if (
        trainer.model_type != trainer.BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(
            "only BPE with byte fallback, no normalization and no user-defined pieces is supported"
        )

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, piece in enumerate(model.pieces):
        text = piece.piece.replace(SPACE_MARK, " ")
        if piece.type == piece_types.NORMAL:
            ids[text], scores[text] = piece_id, piece.score
            surfaces.append(text.encode())
        elif piece.type == piece_types.BYTE:
            byte = int(text.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    prefix = " " if normalizer.add_dummy_prefix else ""
    has_prefix = np.array(
        [bool(prefix) and piece.piece.startswith(SPACE_MARK) for piece in model.pieces]
    )
    return Encoder(
        ids, scores, byte_ids, prefix, trainer.bos_id, trainer.eos_id
    ), Decoder(surfaces, has_prefix)


class Encoder:
    """Encodes text to token ids, with bounded caches of encoded segments and pair compatibility checks."""

    def __init__(
        self,
        ids: dict[str, int],
        scores: dict[str, float],
        byte_ids: dict[int, int],
        prefix: str,
        begin: int,
        end: int,
    ):
        self.ids = ids
        self.scores = scores
        self.byte_ids = byte_ids
        self.prefix = prefix
        self.begin = begin
        self.end = end
        self.shorter = {piece: _longest_proper_prefix(piece, ids) for piece in ids}
        # On reversed text, the Aho-Corasick automaton reports the pieces that start at each position, longest first.
        self.automaton = ahocorasick.Automaton()
        self.inside_a_piece = np.zeros(1 << 16, bool)
        for piece in ids:
            self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()
        self.inside_a_piece[
            [
                left << 8 | right
                for piece in ids
                for left, right in pairwise(piece.encode())
            ]
        ] = True
        self.known_segments: dict[str, bytes] = {}
        self.known_neighbors: dict[tuple[str, str], bool] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and their row offsets.

        Texts are split into segments wherever two adjacent bytes never appear together in a piece. No merge can cross
        such a boundary, so each distinct segment is encoded only once.
        """
        prefixed = pc.binary_join_element_wise(
            self.prefix, pc.replace_substring(column, SPACE_MARK, " "), ""
        )
        texts = Texts.of(pc.if_else(pc.equal(column, ""), column, prefixed))
        is_boundary = np.ones(len(texts.data) + 1, bool)
        left, right = texts.data[:-1], texts.data[1:]
        is_boundary[1:-1] = ~self.inside_a_piece[
            left.astype(np.uint16) << 8 | right
        ] & (right & 0xC0 != 0x80)
        is_boundary[texts.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)

        segments = texts.cut(segment_bounds).dictionary_encode()
        for cache in (self.known_segments, self.known_neighbors):
            if len(cache) > CACHE_ENTRIES:
                cache.clear()
        cached = self.known_segments
        distinct = [
            cached.get(segment) or self._encode_segment(segment)
            for segment in segments.dictionary.to_pylist()
        ]
        encoded = Texts.of(pa.array(distinct, pa.large_binary()).take(segments.indices))

        bounds = encoded.bounds[np.searchsorted(segment_bounds, texts.bounds)] // 4
        special_ids = np.tile([self.begin, self.end], len(column))
        ids = np.insert(
            encoded.data.view(np.int32), np.repeat(bounds, 2)[1:-1], special_ids
        )
        return ids.astype("<i4", copy=False), bounds + 2 * np.arange(len(bounds))

    def split(self, segment: str) -> list[str]:
        """Split a segment into pieces. An out-of-vocabulary character becomes its own piece."""
        last_idx = len(segment) - 1
        longest_matches = dict(reversed(list(self.automaton.iter(segment[::-1]))))
        failed_bitset = bytearray(len(segment) // 8 + 1)
        fallbacks = self.shorter
        pair_cache = self.known_neighbors
        pieces = [""]
        position = 0
        piece = longest_matches.get(last_idx, segment[0])
        while True:
            if not piece:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1:
                pair = pieces[-1], piece
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    is_compatible = pair_cache[pair] = self._compatible(*pair)
                if is_compatible:
                    pieces.append(piece)
                    if end > last_idx:
                        return pieces[1:]
                    position = end
                    piece = longest_matches.get(last_idx - end, segment[end])
                    continue
            piece = fallbacks.get(piece)

    def _encode_segment(self, segment: str) -> bytes:
        ids = array("i")
        for piece in self.split(segment):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return self.known_segments.setdefault(segment, ids.tobytes())

    def _compatible(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` reproduces both pieces, merging by highest score, then leftmost."""
        get_score, no_merge = self.scores.get, -np.inf
        parts = list(left + right)
        merge_scores = [
            get_score(first + second, no_merge) for first, second in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            idx = merge_scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(parts[idx - 1] + parts[idx], no_merge)
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(parts[idx] + parts[idx + 1], no_merge)
        return parts == ([left, right] if left else [right])


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, surfaces: list[bytes], has_prefix: np.ndarray):
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.has_prefix = has_prefix

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each row of ids, stripping the dummy prefix space. Each invalid UTF-8 byte becomes U+FFFD."""
        if ((ids < 0) | (ids >= len(self.surfaces))).any():
            raise InvalidInputError(
                f"ids must lie between 0 and {len(self.surfaces) - 1}"
            )
        pieces = Texts.of(self.surfaces.take(ids))
        starts = pieces.bounds[bounds[:-1]]
        ends = pieces.bounds[bounds[1:]]
        non_empty = starts < ends
        starts[non_empty] += self.has_prefix[
            ids[np.searchsorted(pieces.bounds, starts[non_empty], "right") - 1]
        ]
        data = pieces.data.tobytes()
        return pa.array(
            [_as_text(data[start:end]) for start, end in zip(starts, ends)], pa.string()
        )


def _longest_proper_prefix(piece: str, vocabulary: dict[str, int]) -> str | None:
    return next(
        (
            piece[:end]
            for end in range(len(piece) - 1, 0, -1)
            if piece[:end] in vocabulary
        ),
        None,
    )


def _as_text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
        )
