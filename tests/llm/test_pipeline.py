import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from densefit.llm.pieces import decode_pieces
from densefit.llm.tables import SCHEMAS
from tests.llm.brute_force import sha256
from tests.llm.support import documents, replace_random_words, generate_text

LEAKED_TEXT = generate_text(30, 50)
# The password is fake test data.
TEXTS = [
    generate_text(200, 0),
    replace_random_words(generate_text(200, 0), 1, 0),
    None,
    "123 456",
    f"{generate_text(60, 4)} {LEAKED_TEXT}",
    f"{generate_text(60, 5)} password=made-up-for-the-test",
    generate_text(20_000, 6),
]
ROWS = [
    (i, text, "aa" if i else None, None, len(text or ""))
    for i, text in enumerate(TEXTS)
]


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [0], "text": [LEAKED_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_cleaning_stages_retain_expected_rows_and_preserve_schema(spark, folder):
    docs_df, doc_ids_by_stage = (
        documents(spark, ROWS + ROWS[-1:], SCHEMAS["documents"]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(result_df.toArrow())
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [[0, 1, 4, 5, 6, 6], [0, 4, 5, 6], [0, 5, 6], [0, 5, 6]]
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())


def test_output_token_ids_decode_to_cleaned_texts(spark, folder):
    spark.createDataFrame(ROWS, SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    rows = sorted(decode_pieces(corpus_pipeline.run(spark, folder)).collect())
    assert [row.decoded for row in rows] == [
        TEXTS[0],
        f"{generate_text(60, 5)} [SECRET]",
        TEXTS[6],
    ]
    for row in rows:
        assert (row.ids_sha256, row.decoded_sha256) == (
            sha256(row.ids),
            sha256(row.decoded),
        )
        assert len(np.frombuffer(row.ids, "<u4")) == row.n_tokens


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert (
        stage(spark, documents(spark, [], SCHEMAS["documents"]), folder).collect() == []
    )
