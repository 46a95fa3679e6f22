"""Queries that apply each corpus operator to the full ``documents`` table in a data directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from densefit.llm.collocations import mine_collocations
from densefit.llm.decontamination import find_contamination
from densefit.llm.jaccard_join import jaccard_classes
from densefit.llm.language import identify_languages, train_language_model
from densefit.llm.license_scan import scan_licenses
from densefit.llm.periodic_runs import RUN_FIELDS, find_periodic_runs, most_repeated_run
from densefit.llm.pieces import encode_pieces
from densefit.llm.quality import evaluate_quality
from densefit.llm.secret_scan import PATTERNS, scan_secrets
from densefit.llm.substring_dedup import remove_repeated_words
from densefit.llm.suffix_dedup import remove_repeated_bytes
from densefit.llm.tables import read_corpus_table, read_documents
from densefit.llm.token_counts import count_tokens
from densefit.llm.toxicity import score_toxicity, train_toxicity_model

# DuckDB SQL equivalents of three of the queries. They assume doc_id is unique.
NEAR_DUPLICATE_CLASSES_SQL = (
    Path(__file__).with_name("near_duplicate_classes.sql").read_text(encoding="utf-8")
)
REPEATED_WORDS_SQL = (
    Path(__file__).with_name("repeated_words.sql").read_text(encoding="utf-8")
)
TOP_COLLOCATIONS_SQL = (
    Path(__file__).with_name("top_collocations.sql").read_text(encoding="utf-8")
)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_classes(read_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` fold."""
    documents = read_documents(spark, sf_dir)
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        documents, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings; return per-document removal counts and a cleaned-text digest."""
    n_spans = size("spans").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    cleaned = remove_repeated_bytes(read_documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of the secrets detected in each document.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of each pattern, and ``base_sha256`` hashes their spans.
    ``spans`` lists both pattern matches and random-looking strings as comma-separated ``kind:start:end`` values.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts and the results of the base rules and peer-group outlier checks."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *metrics, "base_failed", "kept", "outliers"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items and highest similarity."""
    annotated = find_contamination(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the packed ids and the decoded text."""
    return encode_pieces(
        read_documents(spark, sf_dir), packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and count its language spans. Training excludes ``held_out`` rows."""
    documents = read_documents(spark, sf_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    n_spans = size("lang_spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license notice count, comma-separated ``licenses`` and highest containment score."""
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        size("notices").cast("long").alias("n_notices"),
        array_join(array_sort(array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("containment"),
    )


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return per-document removal counts and a cleaned-text digest."""
    normalized_text = trim(regexp_replace("kept", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_words(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds a 4,096-token context."""
    return count_tokens(read_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, ranked by association strength."""
    return mine_collocations(read_documents(spark, sf_dir))


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the collapsed text."""
    annotated = find_periodic_runs(documents.select("doc_id", "text")).withColumn(
        "best", most_repeated_run("runs")
    )
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *(run[field] for field in RUN_FIELDS)),
    )
    return annotated.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the doc_id string modulo ``n_folds`` equals ``fold``. A null doc_id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
