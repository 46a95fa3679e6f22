import random

import pytest

from densefit.errors import ModelTooLargeError
from densefit.llm import license_scan
from densefit.llm.license_scan import BAND_ROWS, bands_for_recall, scan_licenses
from densefit.llm.license_templates import PASSAGES, standard_templates
from tests.llm.brute_force import sliding_windows
from tests.llm.support import documents, replace_random_words, generate_text


def notices(spark, texts, **options) -> list[list]:
    return [
        row.notices
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_each_standard_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    actual = notices(
        spark,
        [
            f"{generate_text(12, 1)}\n{text.upper()}\n{generate_text(12, 2)}"
            for _, text in templates
        ],
    )
    assert [
        [(n.license, n.containment, n.first_word) for n in doc_notices]
        for doc_notices in actual
    ] == [[(name, 1.0, 12)] for name, _ in templates]


def test_scan_handles_edge_cases(spark):
    multi_notice_text = f"All rights reserved. {generate_text(40_000, 1)} {PASSAGES['MIT']} All rights reserved"
    texts = [
        None,
        "",
        "All rights",
        "reserved",
        "licensed under the",
        "all rights reserved",
        multi_notice_text,
        multi_notice_text,
    ]
    actual = [
        [notice.license for notice in doc_notices]
        for doc_notices in notices(spark, texts)
    ]
    assert (
        actual
        == [[]] * 5
        + [["All-Rights-Reserved"]]
        + [["All-Rights-Reserved", "MIT", "All-Rights-Reserved"]] * 2
    )
    assert notices(spark, []) == []
    assert notices(spark, ["any text"], templates=[]) == [[]]


def test_edited_templates_match_iff_containment_meets_threshold(spark):
    templates = [
        (f"size {size}", generate_text(size, size))
        for size in (6, 11, 16, 20, 21, 41, 120)
    ]
    cases = [
        (name, text, replace_random_words(text, 1 + seed % (1 + len(text) // 40), seed))
        for name, text in templates
        for seed in range(40)
    ]
    expected = []
    for name, text, edited_text in cases:
        template_bigrams, doc_bigrams = (
            {*sliding_windows(tuple(words.split()), 2)} for words in (text, edited_text)
        )
        containment = len(template_bigrams & doc_bigrams) / len(template_bigrams)
        expected.append([(name, containment)] if containment >= 0.8 else [])
    actual = notices(
        spark, [edited_text for _, _, edited_text in cases], templates=templates
    )
    assert [
        [notice[:2] for notice in doc_notices] for doc_notices in actual
    ] == expected
    assert 50 < expected.count([]) < 230


def test_detects_short_notice_with_inserted_word(spark):
    texts = [
        "Licensed under the Apache Software License, Version 2.0",
        "Licensed under the new BSD 3-Clause License",
    ]
    assert notices(spark, texts) == [
        [("Apache-2.0", 6 / 7, 0, 9)],
        [("BSD-3-Clause", 5 / 6, 0, 8)],
    ]


def test_templates_with_insertions_match_iff_window_containment_meets_threshold(spark):
    # Insert runs of words into copies of synthetic templates, sometimes replacing an existing word.
    templates = {
        f"size {size}": [f"t{size}w{i}" for i in range(size)]
        for size in (*range(5, 14), 16, 21, 41, 120)
    }
    rng, texts, expected = random.Random(0), [], []
    for name, template in [*templates.items()] * 60:
        edited_words = list(template)
        for _ in range(rng.randint(1, 1 + len(template) // 7)):
            position = rng.randrange(len(edited_words))
            edited_words[position : position + (rng.random() < 0.2)] = [
                "extra"
            ] * rng.randint(1, 4)
        texts.append(
            " ".join(
                [
                    generate_text(rng.randrange(9), 1),
                    *edited_words,
                    generate_text(rng.randrange(9), 2),
                ]
            )
        )
        template_bigrams, doc_bigrams = set(
            sliding_windows(tuple(template), 2)
        ), sliding_windows(tuple(texts[-1].split()), 2)
        window_size = len(template_bigrams) + 2 * (len(template_bigrams) // 4)
        matches = max(
            len(template_bigrams.intersection(doc_bigrams[i : i + window_size]))
            for i in range(len(doc_bigrams))
        )
        expected.append(
            [(name, matches / len(template_bigrams))]
            if matches / len(template_bigrams) >= 0.8
            else []
        )
    matches = notices(
        spark,
        texts,
        templates=[(name, " ".join(template)) for name, template in templates.items()],
    )
    assert [
        [notice[:2] for notice in doc_notices] for doc_notices in matches
    ] == expected
    assert 100 < expected.count([]) < len(expected) - 100


def test_adjacent_notices_have_non_overlapping_spans(spark):
    text = (
        "Released under the MIT License. " * 2
        + f"{PASSAGES['MIT']}. All rights reserved. End of the file."
    )
    [actual] = notices(spark, [text])
    assert actual == [
        ("MIT", 1, 0, 5),
        ("MIT", 1, 5, 10),
        ("MIT", 1, 10, 59),
        ("All-Rights-Reserved", 1, 59, 62),
    ]


@pytest.mark.parametrize("similarity", [0.5, 2 / 3, 0.9, 1.0])
def test_band_count_is_minimal_for_target_recall(similarity):
    n_bands = bands_for_recall(similarity, 0.9999)
    miss_probability = 1 - similarity**BAND_ROWS
    assert miss_probability**n_bands <= 1e-4 < miss_probability ** (n_bands - 1)


def test_notice_requires_license_name_and_unknown_version_falls_back_to_family(spark):
    header = "under the terms of the GNU {} Public License as published by the Free Software Foundation;"
    header += " either version {}"
    cases = {
        "Under the terms of the lease, rent is due monthly.": [],
        "Under the terms of the treaty, the prisoners were released under the flag. See also GPLv3.": [],
        "Tuition is set under the terms of the MIT charter.": [],
        "Licensed under CC BY-SA 2.5": ["CC-BY-SA-2.5"],
        "Licensed under CC BY-SA 2.1 Japan, 0 changes": ["CC-BY-SA"],
        "Licensed under the Apache License, Version 1.1": ["Apache"],
        "under the terms of the GNU AGPLv3": ["AGPL-3.0"],
        header.format("Library General", 2): ["LGPL-2.0"],
        header.format("General", 3): ["GPL-3.0"],
        header.format("General", 9): ["GPL"],
    }
    assert [
        [notice.license for notice in doc_notices]
        for doc_notices in notices(spark, cases)
    ] == list(cases.values())


def test_scanning_templates_in_batches_matches_single_pass(spark, monkeypatch):
    templates = [(f"old {seed}", generate_text(60, seed)) for seed in range(4)]
    templates += [
        (f"new {seed}", replace_random_words(generate_text(60, seed), 2, seed))
        for seed in range(4)
    ]
    multi_notice_text = f"{templates[0][1]} {generate_text(30, 50)} {templates[7][1]}"
    texts = [
        *(text for _, text in templates),
        multi_notice_text,
        multi_notice_text,
        None,
        "",
        generate_text(60, 51),
    ]
    single_pass_notices = notices(spark, texts, templates=templates)
    assert [notice.license for notice in single_pass_notices[8]] == ["old 0", "new 3"]

    monkeypatch.setattr(license_scan, "MAX_MODEL_VALUES", 16_000)
    assert len(list(license_scan._build_scanners(templates, 0.8, 0.9999))) > 1
    assert notices(spark, texts, templates=templates) == single_pass_notices
    assert notices(spark, [], templates=templates) == []
    with pytest.raises(ModelTooLargeError):
        notices(spark, texts, templates=[("endless", generate_text(2000, 1))])
