import base64
import os
import random
from string import ascii_lowercase, ascii_uppercase

from tokenizers import Tokenizer

from densefit.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm import brute_force
from tests.llm.support import assert_same_rows, documents, generate_text

# All credentials in this file are fake test data.
HIGH_ENTROPY_TOKEN = "q8Zr2LxV0pTn7YbK4wHs9Jd3"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def collect_secrets(spark, texts) -> list[list[tuple]]:
    rows = (
        scan_secrets(documents(spark, enumerate(texts)))
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, secrets)) for _, secrets in sorted(rows)]


def test_pattern_detection_matches_brute_force(spark):
    texts = [
        None,
        "",
        f"😀é {FAKE_AWS_ACCESS_KEY} AKIA1234567890123 {'0f' * 8} {'0f' * 7}0",
        f'API_KEY" : \'{"ab12" * 5}\' password=short token=secret=x token = "twelve_chars"',
        "token=secret = abcdefghijklmnop, ſecret=abcdefghijklmnop, to\N{KELVIN SIGN}en=abcdefghijklmnop",
        f"{generate_text(40_000, 1, 'cc')} passwd:{HIGH_ENTROPY_TOKEN}",
    ]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secrets(spark, texts * 2)
    ]
    assert pattern_spans == [
        brute_force.find_secrets_by_pattern(text) for text in texts * 2
    ]


def test_detects_random_strings_by_token_density(spark):
    rng = random.Random(0)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(200)
    ]
    spans = collect_secrets(spark, [f"é is {key}." for key in keys])
    assert (
        sum(
            doc_spans == [("random", 5, 5 + len(key))]
            for doc_spans, key in zip(spans, keys)
        )
        >= 198
    )


def test_digests_identifiers_and_words_are_not_flagged(spark):
    benign_texts = [
        "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B",
        "123e4567-e89b-12d3-a456-426614174000",
        f"sha512-{HIGH_ENTROPY_TOKEN}{HIGH_ENTROPY_TOKEN}==",
        "XMLHttpRequestEventTarget2 MAX_RETRY_COUNT_PER_HOST_V2 usr/lib/x86_64-linux-gnu/libz",
        "Donaudampfschifffahrtsgesellschaft 2024-01-02_12-30-59_0001",
        generate_text(500, 1, "bb"),
    ]
    assert collect_secrets(spark, benign_texts) == [[]] * len(benign_texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"é token={'ab12' * 5} 😀 {HIGH_ENTROPY_TOKEN}", 0),
        (2, f"{FAKE_AWS_ACCESS_KEY}!", None),
        (None, None, None),
        (4, "clean", 99),
    ]
    df = documents(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = redact_secrets(df, "#", length_col="n_chars")
    assert redacted_df.dtypes == df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [(1, "é # 😀 #", 7), (2, "#!", 2), *rows[2:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_secrets(spark, []) == []


def test_single_case_random_strings_are_flagged_iff_token_density_exceeds_threshold(
    spark,
):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(letters, k=32))
        for letters in (ascii_lowercase, ascii_uppercase)
        for _ in range(200)
    ]
    expected = [[("random", 0, 32)] * (len(tokenizer.encode(key)) > 16) for key in keys]
    assert collect_secrets(spark, keys) == expected
    assert expected.count([]) < 20


def test_redacts_document_with_many_secrets(spark):
    log_text = "".join(f"é {number:016x}\n" for number in range(100_000))
    assert (
        redact_secrets(documents(spark, [(1, log_text)]), "#").first().text
        == "é #\n" * 100_000
    )
