"""Test license detection against a brute-force comparison of every window with every template."""

import math
import random
import re

import pytest
from pyspark.sql.functions import array_join, inline

from shipstop.llm import license_scan, queries
from shipstop.llm.license_notices import NOTICE_TEMPLATES, LicenseTemplate
from shipstop.llm.license_scan import (
    MIN_SIMILARITY,
    ROWS_PER_BAND,
    required_bands,
    scan_licenses,
)
from tests.llm.support import make_documents, generate_text
from tests.support import assert_rows, physical_plan, rows


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def best_containment(template, text):
    template_shingles = shingles(template)
    doc_shingles = shingles(text)
    window_size = math.ceil(len(template_shingles) * license_scan.MATCH_SPAN_FACTOR)
    overlaps = (
        len({*template_shingles} & {*doc_shingles[i : i + window_size]})
        for i in range(len(doc_shingles))
    )
    return max(overlaps, default=0) / len({*template_shingles})


def test_required_bands_bounds_false_negative_rate():
    for max_miss_rate in (0.01, 1e-6):
        assert (1 - MIN_SIMILARITY**ROWS_PER_BAND) ** required_bands(
            max_miss_rate
        ) <= max_miss_rate


def test_detects_each_notice_without_false_positives_on_edge_cases(spark, monkeypatch):
    plans, original_stage = [], license_scan.stage

    def record_and_stage(df):
        plans.append(physical_plan(df))
        return original_stage(df)

    monkeypatch.setattr(license_scan, "stage", record_and_stage)
    cases = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)}\n{notice.text.upper()} {generate_text(1, 5)}",
            notice.license,
        )
        for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    ]
    cases += [
        (
            -1,
            "under CC BY 4.0, and the pictures under CC BY-SA 4.0",
            "CC-BY-4.0,CC-BY-SA-4.0",
        ),
        *[
            (
                -2,
                f"{generate_text(1, 200_000)} all$$$ rights### reserved",
                "All-Rights-Reserved",
            )
        ]
        * 2,
        (-3, f"under the sea {generate_text(1, 20)} the MIT License", ""),
        *[
            (-4, None, ""),
            (-5, "", ""),
            (-6, "word", ""),
            (None, "All rights reserved", ""),
        ],
    ]
    result_df = scan_licenses(make_documents(spark, [case[:2] for case in cases]))
    licenses_df = result_df.select("doc_id", array_join("matches.license", ","))
    assert_rows(licenses_df, [case[::2] for case in cases])
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian", " ".join([*plans, physical_plan(result_df)])
    )


def test_corrupted_notices_match_according_to_containment_threshold(spark):
    rng = random.Random(1)
    templates = [
        LicenseTemplate(f"L{size}", f"L{size}", generate_text(size, size))
        for size in (3, 6, 20, 70)
    ]
    texts = []
    for doc_id in range(200):
        template_words = rng.choice(templates).text.split()
        words = [word if rng.random() > 0.1 else "x y" for word in template_words]
        texts.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(-doc_id, doc_id % 17),
                        *words,
                        generate_text(doc_id, 9),
                    ]
                ),
            )
        )
    expected = [
        (doc_id, template.license, containment)
        for doc_id, text in texts
        for template in templates
        if (containment := best_containment(template.text, text)) >= 0.75
    ]
    result_df = scan_licenses(make_documents(spark, texts), templates, containment=0.75)
    assert 80 < len(expected) < 190
    assert_rows(
        result_df.select("doc_id", inline("matches")).drop("end_word"), expected
    )


def test_document_licenses_detects_notices_in_sample_data(spark, sample_dir):
    license_phrases = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "the MIT License",
    }
    texts = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            ",".join(
                name for name, phrase in license_phrases.items() if phrase in text
            ),
        )
        for doc_id, text in texts
    ]
    assert_rows(
        queries.document_licenses(spark, sample_dir).select("doc_id", "licenses"),
        expected,
    )


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("MIT", "MIT", "MIT License")]
        )
