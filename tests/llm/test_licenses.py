"""Tests for license detection and inheritance through a directory tree."""

import re
import textwrap
from collections import Counter
from math import hypot, log

import pytest

from depotflow.llm.license_templates import TEMPLATES
from depotflow.llm.licenses import read_templates, scan_licenses
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.support import to_multiset, physical_plan

MIT, APACHE, GPL = (TEMPLATES[name][0] for name in ("MIT", "Apache-2.0", "GPL-3.0"))


def run_license_scan(spark, files: list[tuple], *options):
    rows = [(doc_id, text, path) for doc_id, (path, text) in enumerate(files)]
    return scan_licenses(documents(spark, rows, "path string"), *options).orderBy(
        "doc_id"
    )


def test_detects_every_template_as_license_file_and_rewrapped_header(spark):
    files, expected = [], []
    for name, templates in TEMPLATES.items():
        for template in templates:
            comment = "\n".join(f"# {line}" for line in textwrap.wrap(template, 95))
            files += [
                (f"{len(files)}/COPYING", template),
                ("a.py", f"{comment}\n{generate_text(1, 50)}"),
            ]
            expected += [(name, "license_file"), (name, "header")]
    result_df = run_license_scan(spark, files)
    assert [(row.license, row.origin) for row in result_df.collect()] == expected
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_files_inherit_nearest_ancestor_license(strained):
    cases = [
        ("a/LICENSE", f"Copyright (c) 2024 Someone\n{MIT}", "MIT", "a/LICENSE"),
        ("a/b/c/deep.py", "code", "MIT", "a/LICENSE"),
        ("./a//odd.py", None, "MIT", "a/LICENSE"),
        ("a/license.py", "def check_license(): pass", "MIT", "a/LICENSE"),
        ("a/own.py", f"{generate_text(1, 30_000)}\n{APACHE}", "Apache-2.0", "a/own.py"),
        ("a/vendor/Licence.txt", GPL, "GPL-3.0", "a/vendor/Licence.txt"),
        ("a/vendor/x/lib.c", "code", "GPL-3.0", "a/vendor/Licence.txt"),
        ("a/closed/LICENSE", None, "NOASSERTION", "a/closed/LICENSE"),
        ("a/closed/lib.c", "code", "NOASSERTION", "a/closed/LICENSE"),
        ("ab/other.py", "code", None, None),
        ("tie/LICENSE-MIT", MIT, "MIT", "tie/LICENSE-MIT"),
        ("tie/LICENSE-APACHE", APACHE, "Apache-2.0", "tie/LICENSE-APACHE"),
        ("tie/lib.rs", "", "Apache-2.0", "tie/LICENSE-APACHE"),
        (None, "code", None, None),
    ]
    results = run_license_scan(strained, [case[:2] for case in cases]).collect()
    assert [(row.license, row.declared_in) for row in results] == [
        case[2:] for case in cases
    ]


def test_custom_template_cosine_matches_dense_tfidf_reference(spark, tmp_path):
    texts = [
        "use it but do not sell it",
        "do what you want",
        "you may use it, but not sell it!",
    ]
    for name, text in zip(["Strict", "Free"], texts):
        (tmp_path / f"{name}.txt").write_text(text)
    tokenized = [re.findall(r"\w+", text) for text in texts]
    counts = [Counter([*words, *zip(words, words[1:])]) for words in tokenized]
    idf = {
        term: 1 + log(4 / (1 + sum(term in c for c in counts)))
        for term in sum(counts, Counter())
    }
    strict_vec, _, doc_vec = (
        {t: (1 + log(n)) * idf[t] for t, n in tf.items()} for tf in counts
    )
    dot_product = sum(
        weight * doc_vec.get(term, 0) for term, weight in strict_vec.items()
    )
    row = run_license_scan(
        spark, [("LICENSE", texts[2])], read_templates(spark, str(tmp_path))
    ).first()
    assert row.license == "Strict"
    assert row.cosine == pytest.approx(
        dot_product / hypot(*strict_vec.values()) / hypot(*doc_vec.values())
    )


def test_edge_case_rows_inherit_root_license_and_empty_input_returns_no_rows(spark):
    rows = [(*row, "same/path") for row in edge_case_documents()] + [
        (0, MIT, "LICENSE")
    ] * 2
    result_df = scan_licenses(documents(spark, rows, "path string")).select(
        "doc_id", "license"
    )
    assert to_multiset(result_df) == to_multiset((row[0], "MIT") for row in rows)
    assert run_license_scan(spark, []).count() == 0


def test_notice_score_is_unaffected_by_other_license_files(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    notice_df = documents(spark, [(-1, notice, "a.txt")], "path string").select(
        "doc_id", "path", "text"
    )
    licenses_df = spark.range(40_000).selectExpr(
        "id",
        "concat(id, '/LICENSE')",
        "concat('Owner', id, '. Released under the MIT License')",
    )
    isolated_row, combined_row = (
        scan_licenses(df).where("doc_id = -1").first()
        for df in (notice_df, notice_df.union(licenses_df))
    )
    assert combined_row.license == "GPL-3.0"
    assert combined_row == isolated_row


def test_scores_full_notice_separately_from_unrelated_legal_terms(spark):
    noise = "The farmers asked for permission to distribute water, citing their ancient rights."
    cases = [
        (noise, None),
        (f"{noise}\nAll rights reserved.", "LicenseRef-Proprietary"),
    ]
    for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-3.0", "MIT"):
        license_text = TEMPLATES[name][0].replace("the copyright holder", "Acme Inc.")
        for width in (30, 72):
            header = "\n".join(
                f"# {line}" for line in textwrap.wrap(license_text, width)
            )
            cases += [
                (f"{header}\n{generate_text(1, 50)}", name),
                (
                    f"# Copyright 2024 Acme Inc.\n# All rights reserved.\n#\n{header}",
                    name,
                ),
                ("\n".join([*[noise] * 21, header, *[noise] * 20]), name),
            ]
    for notice, name in [
        ("Released under the MIT License.", "MIT"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under the GNU General Public License,\nversion 3.", "GPL-3.0"),
    ]:
        separators = (" ", "\n", f"\n{generate_text(2, 500)}\n")
        cases += [(sep.join([noise, notice, noise]), name) for sep in separators]
    cases.append((f"{noise}\n{MIT}\n{noise}", "MIT"))
    results = run_license_scan(spark, [("a.py", text) for text, _ in cases]).collect()
    assert [row.license for row in results] == [name for _, name in cases]
    assert results[-1].cosine == 1
