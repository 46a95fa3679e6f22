"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except tokenization
preserves its input columns, including any extra ones, and empty input always produces empty output. Text is never
truncated: each document is loaded in full by a single task, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from densefit.llm.decontamination import drop_contaminated
from densefit.llm.documents import stored
from densefit.llm.jaccard_join import drop_near_duplicates
from densefit.llm.language import filter_by_language_score, train_language_model
from densefit.llm.pieces import encode_pieces
from densefit.llm.secret_scan import redact_secrets
from densefit.llm.tables import read_corpus_table, read_documents


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the ``lang`` labels.

    Rows with a null ``lang`` are scored like any other. If there is no usable training data, all rows are kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest doc_id per near-duplicate group and one copy of duplicate rows.

    Documents whose text is null or has no words are never treated as near-duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for modified texts. All rows are kept, and null texts remain null."""
    return redact_secrets(docs, length_col="n_chars")


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` (little-endian int32), with hashes of the IDs and decoded text.

    Null or empty text produces only the BOS and EOS tokens.
    """
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encode_pieces(docs, packed=True, decode=True).select(
        "doc_id", "n_tokens", *digests, "ids"
    )


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_masking", secret_masking),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
