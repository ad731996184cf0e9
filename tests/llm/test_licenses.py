"""Tests for license detection. The copyright holders and the in-house license are fictional."""

from __future__ import annotations

import textwrap
from importlib.resources import files
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dockwatch.llm.license_catalog import FULL_TEXT_DIGESTS
from dockwatch.llm.licenses import canonical_digest, canonicalize_lines, scan_licenses
from dockwatch.llm.reports import license_scan
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import create_df, sort_rows, rows_of

MIT, BSD = (
    files("dockwatch.llm").joinpath("license_texts", f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def digest(text):
    return canonical_digest(canonicalize_lines(text))


@pytest.mark.parametrize(
    "variant",
    [
        MIT.upper(),
        textwrap.fill(MIT, 30).replace("\n", "\r\n"),
        textwrap.indent(f"Copyright (c) 2020 Jo Doe\n© Acme\n{MIT}", " * "),
        f"Copyright 2020 Acme. All rights reserved.\n{MIT}",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("HOLDERS", "OWNERS"),
        MIT.replace(" and ", " & ").replace("fi", "ﬁ"),
    ],
)
def test_digest_ignores_cosmetic_changes(variant):
    assert digest(variant) == digest(MIT)


@pytest.mark.parametrize(
    "variant",
    [MIT.replace("free of", "for a"), MIT + "No resale.", f"Copyright is void.\n{MIT}"],
)
def test_digest_detects_substantive_changes(variant):
    assert digest(variant) != digest(MIT)


def test_scan_handles_full_texts_notices_and_edge_cases(like_a_cluster):
    bulleted = BSD.replace("1.", "*").replace("2.", "(b)").replace("3.", "-")
    notices = (
        "x\n" * 50_000 + "// SPDX-License-Identifier: MPL-2.0\nLicenced under the GPLv2"
    )
    cases = [
        (1, f"MIT License\n\nCopyright (c) 2020 Jo Doe\n\n{MIT}", "text", ["MIT"], []),
        (
            2,
            f"Copyright 2020 Acme\nAll rights reserved.\n{bulleted}",
            "text",
            ["BSD-3-Clause"],
            [],
        ),
        (3, notices, "line", ["GPL-2.0", "MPL-2.0"], [50_001, 50_002]),
        (
            3,
            "Hello\n© 2020 Acme, all rights reserved",
            "line",
            [ALL_RIGHTS_RESERVED],
            [2],
        ),
        (None, "Not released under the MIT License.", None, [], []),
        *[(10 + n, text, None, [], []) for n, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    docs_df = documents(like_a_cluster, [case[:2] for case in cases + cases[:1]])
    result_df = scan_licenses(with_conflicting_columns(docs_df, "digests", "license"))
    expected = sort_rows((case[0], *case[2:]) for case in cases)
    assert rows_of(result_df["doc_id", "scope", "licenses", "notice_lines"]) == expected
    assert rows_of(scan_licenses(docs_df.limit(0))) == []


def test_scan_uses_custom_catalog(spark):
    rows = [("House-1", "internal", "Staff only."), ("House-2", None, "STAFF only")]
    rows += [("Blank", "internal", None)]
    catalog_df = create_df(spark, rows, "license string, category string, text string")
    result_df = scan_licenses(
        documents(spark, [(1, "staff\nonly!"), (2, None)]), catalog_df
    )
    assert rows_of(result_df["doc_id", "licenses", "categories"]) == [
        (1, ["House-1", "House-2"], ["internal"]),
        (2, [], []),
    ]


def test_catalog_accepts_digest_instead_of_text(spark):
    schema = "license string, category string, text string, digest string"
    catalog_df = create_df(
        spark, [("House-1", None, None, digest("Staff only."))], schema
    )
    result_df = scan_licenses(
        documents(spark, [(1, "STAFF ONLY"), (2, None)]), catalog_df
    )
    assert rows_of(result_df["doc_id", "licenses"]) == [(1, ["House-1"]), (2, [])]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the licence texts of Debian"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    cases = []
    for name in dict(FULL_TEXT_DIGESTS):
        filename = name.removesuffix(".0") if "GPL" in name else name
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (name, text),
            (name, textwrap.indent(f"© 2020 Acme\n{terms}".upper(), "# ")),
        ]
    result_df = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    expected = [(n, "text", [name]) for n, (name, _) in enumerate(cases)]
    assert rows_of(result_df["doc_id", "scope", "licenses"]) == expected


def test_detects_notices_in_sample_data(spark, sample_dir):
    notices = {
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = [
        (
            doc["doc_id"],
            sorted(map(notices.get, notices.keys() & doc["text"].split("\n"))),
        )
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert any(licenses for _, licenses in expected)
    assert rows_of(license_scan(spark, sample_dir)["doc_id", "licenses"]) == sort_rows(
        expected
    )
