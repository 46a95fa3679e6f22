"""Validate queries on the full tables against SQL, brute-force references or held-out labels."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from densefit.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.support import assert_same_rows, generate_text
from tests.support import assert_matches_sql, assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def texts(data) -> list[tuple]:
    return data.rows("SELECT doc_id, text FROM documents")


def test_near_duplicate_classes(spark, data):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, data.path),
        data,
        queries.NEAR_DUPLICATE_CLASSES_SQL,
    )


def test_repeated_words(spark, data):
    assert_matches_sql(
        queries.repeated_words(spark, data.path), data, queries.REPEATED_WORDS_SQL
    )


def test_repeated_bytes(spark, data, texts):
    expected = [
        (*counts, sha256(deduplicated))
        for *counts, deduplicated in brute_force.without_repeated_bytes(texts, 200)
    ]
    assert_same_rows(queries.repeated_bytes(spark, data.path), expected)


def test_toxicity_scores(spark, data):
    labels = dict(data.rows("SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"))
    rows = queries.toxicity_scores(spark, data.path).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted == label for predicted, label in held_out]) >= 0.93
    assert np.mean([predicted for predicted, label in held_out if label]) >= 0.5


@pytest.mark.parametrize(
    "query, fold, folds",
    [(queries.toxicity_scores, 0, 5), (queries.document_languages, 2, 4)],
)
def test_held_out_labels_do_not_affect_predictions(spark, tmp_path, query, fold, folds):
    # The toxic texts are synthetic test data.
    ids, results = range(60), []
    texts = [
        generate_text(20, i, "bb") + " dimwit" if i % 2 else generate_text(20, i, "aa")
        for i in ids
    ]
    for flipped in (False, True):
        labels = [
            i % 2 ^ (flipped and zlib.crc32(b"%d" % i) % folds == fold) for i in ids
        ]
        (input_dir := tmp_path / str(flipped)).mkdir()
        langs = ["bb" if label else "aa" for label in labels]
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts, "lang": langs}),
            input_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": ids, "toxic": pa.array(labels, pa.int32())}),
            input_dir / "labels.parquet",
        )
        results.append(query(spark, str(input_dir)).collect())
    assert_rows(*results)


def test_secret_spans(spark, data, texts):
    def summarize_spans(spans: list[tuple]) -> tuple:
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        )

    expected = [
        (doc_id, *summarize_spans(brute_force.find_secrets_by_pattern(text)))
        for doc_id, text in texts
    ]
    result_df = queries.secret_spans(spark, data.path)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert_same_rows(result_df.drop("spans"), expected)


def test_quality_report(spark, data, texts):
    rows = queries.quality_report(spark, data.path).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts],
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    labels = dict(
        data.rows("SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL")
    )
    labeled_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 50]
    assert np.mean([row.kept == labels[row.doc_id] for row in labeled_rows]) > 0.98


def test_benchmark_contamination(spark, data):
    exact_match_ids = data.rows(
        "SELECT doc_id FROM documents d JOIN benchmark b ON b.text <> '' AND contains(d.text, b.text)"
    )
    flagged_ids = {
        (row.doc_id,)
        for row in queries.benchmark_contamination(spark, data.path)
        .filter("contaminated")
        .collect()
    }
    assert set(exact_match_ids) <= flagged_ids
    assert len(flagged_ids) <= 1.1 * len(set(exact_match_ids))


def test_piece_round_trip(spark, data, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in texts
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.piece_round_trip(spark, data.path), expected)


def test_document_languages(spark, data):
    languages = dict(
        data.rows(
            "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text <> ''"
        )
    )
    rows = queries.document_languages(spark, data.path).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in languages]
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) > 0.98


def test_license_notices(spark, data, texts):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "MIT": "released under the mit license",
    }
    normalized_texts = (
        (doc_id, " ".join(re.findall(r"\w+", (text or "").lower())))
        for doc_id, text in texts
    )
    expected = [
        (doc_id, ",".join(name for name in phrases if phrases[name] in text))
        for doc_id, text in normalized_texts
    ]
    assert_same_rows(
        queries.license_notices(spark, data.path).select("doc_id", "licenses"), expected
    )


def test_token_counts(spark, data, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    counts = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.token_counts(spark, data.path),
        [(*row, row[-1] > 4096) for row in counts],
    )


def test_top_collocations(spark, data):
    assert_matches_sql(
        queries.top_collocations(spark, data.path), data, queries.TOP_COLLOCATIONS_SQL
    )
