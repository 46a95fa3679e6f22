import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from densefit import InvalidInputError
from densefit.llm.pieces import decode_pieces, encode_pieces, load_model, model_format
from densefit.llm.texts import counts_to_bounds
from tests.llm.support import assert_same_rows, documents, generate_text

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
ENCODER, DECODER = load_model(MODEL_PATH)

FRAGMENTS = st.one_of(
    st.text(max_size=4),
    st.integers(0, 31_999).map(REFERENCE_TOKENIZER.id_to_piece),
    st.builds(str.__mul__, st.sampled_from(" ▁\n\r\t-=.a0é😀\0"), st.integers(1, 40)),
)


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=3))
def test_encode_matches_sentencepiece(texts):
    ids, bounds = ENCODER.encode(pa.array(texts))
    assert [row.tolist() for row in np.split(ids, bounds[1:-1])] == list(
        map(library_ids, texts)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(rows):
    decoded = DECODER.decode(
        np.array(sum(rows, []), np.int32), counts_to_bounds(list(map(len, rows)))
    )
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) if row else "" for row in rows
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_matches_sentencepiece_on_edge_cases(spark, packed):
    texts = [None, "", " ", "a▁b", "<s>\r\n", "日本語 𓀀", "same", "same"]
    texts += [generate_text(20_000, 1, "cc"), "ab" * 20_000, " " * 5000]
    round_trip_df = decode_pieces(
        encode_pieces(documents(spark, [(None, text) for text in texts]), packed=packed)
    )
    rows = round_trip_df.select("text", "n_tokens", "ids", "decoded").collect()
    actual = [
        (text, n, *(np.frombuffer(ids, "<u4") if packed else ids), decoded)
        for text, n, ids, decoded in rows
    ]
    expected = [
        (text, len(ids), *ids, REFERENCE_TOKENIZER.decode(ids))
        for text, ids in zip(texts, map(library_ids, texts))
    ]
    assert_same_rows(actual, expected)


def test_handles_null_ids_and_empty_input(spark):
    assert (
        decode_pieces(spark.createDataFrame([(None,)], "ids array<int>"))
        .first()
        .decoded
        == ""
    )
    assert encode_pieces(documents(spark, []), decode=True).collect() == []


def test_rejects_out_of_range_ids_and_non_bpe_models(tmp_path):
    with pytest.raises(InvalidInputError, match="31999"):
        DECODER.decode(np.array([32_000]), np.array([0, 1]))
    model = model_format.ModelProto.FromString(
        REFERENCE_TOKENIZER.serialized_model_proto()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="only BPE"):
        load_model(str(tmp_path / "unigram.model"))
