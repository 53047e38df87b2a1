import time

import pytest

from skyledger.llm import queries
from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate
from skyledger.llm.licenses import build_index, scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_texts,
    write_corpus,
)


def test_detects_base_phrases_at_any_position(spark, any_corpus):
    expected = [brute_force.license_report(text) for text in read_texts(any_corpus)]
    rows = collect_sorted_by_id(queries.license_scan(spark, any_corpus))
    assert [row[1:6] for row in rows] == expected
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == 1 if row.n_base else 0 <= row.score <= 1


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"{generate_prose(20, 1)}\n{template.text}.\n{generate_prose(20, 2)}"
        for template in TEMPLATES
    ]
    for template_id, row in enumerate(
        collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ):
        assert (20, TEMPLATES[template_id].label, template_id, 1.0) in row.matches
        assert {match.label for match in row.matches} == {TEMPLATES[template_id].label}


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    texts = [
        "Permission is hereby granted, free of charge, to every person obtaining a copy of this software",
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this software",
        "hereby granted, free of charge, to any person obtaining a copy of this software",
        "software this of copy a obtaining person any to charge of free granted hereby is permission",
        "under the GNU General Public License, version 2",
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [[match.label for match in row.matches] for row in rows] == [
        ["mit"],
        [],
        ["mit"],
        [],
        ["gpl-2"],
    ]
    assert 0.7 < rows[0].matches[0].score < 1 and rows[2].matches[0].start == 0


def test_indexes_templates_by_highest_idf_words():
    idf = {"under": 2, "the": 1, "zlib": 9, "license": 3}
    assert build_index([LicenseTemplate("zlib", "Under the zlib license")], idf, 2) == {
        "zlib": [(0, 2)],
        "license": [(0, 3)],
    }


def test_labels_short_names_and_spdx_tags(spark):
    tags = {
        f"// SPDX-License-Identifier: {tag}": tag.lower()[:4]
        for tag in ("AGPL-3.0-only", "LGPL-2.1")
    }
    notices = tags | {
        "SPDX-License-Identifier: MPL-2.0": "mpl-2",
        "MIT License": "mit",
        "(GPLv3)": "gpl-3",
        "Creative Commons Attribution 4.0 International License": "cc-by",
    }
    rows = collect_sorted_by_id(scan_licenses(documents(spark, list(notices))))
    assert [[match.label for match in row.matches] for row in rows] == [
        [label] for label in notices.values()
    ]


def test_scans_repeated_notices_in_linear_time(spark, tmp_path):
    text = "CC BY-NC " * 200_000
    start_time = time.perf_counter()
    (row,) = queries.license_scan(spark, write_corpus(tmp_path, [text])).collect()
    assert (
        row[1:6] == brute_force.license_report(text)
        and time.perf_counter() - start_time < 120
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no template is empty"):
        scan_licenses(documents(spark, []), [LicenseTemplate("x", "(*)")])


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    queries.license_scan(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert plan.count("regexp_extract_all") == 1
