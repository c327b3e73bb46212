"""Test licence detection on variants of standard texts. The copyright holders are fictional."""

import textwrap

from orderlake.llm.licence_texts import TEXTS
from orderlake.llm.licences import (
    read_licences,
    scan_licences,
    build_standard_catalogue,
)
from tests.compare import collect_sorted
from tests.llm.conftest import random_text


def test_matches_licences_regardless_of_line_wrapping(spark, texts):
    variants = [
        (
            name,
            f"Copyright (c) {year} Made Up Ltd.\n\n{textwrap.fill(TEXTS[name], year - 1950)}",
        )
        for name in ("MIT", "ISC", "0BSD", "Apache-2.0")
        for year in range(1990, 2030)
    ]
    documents_df = texts((doc_id, text) for doc_id, (_, text) in enumerate(variants))
    result_df = scan_licences(documents_df, build_standard_catalogue(spark))
    assert collect_sorted(result_df, "doc_id", "licence") == [
        (n, name) for n, (name, _) in enumerate(variants)
    ]


def test_matches_normalized_text_and_detects_notices(spark, texts):
    bsd_text = TEXTS["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR")
    for clause_number in "123":
        bsd_text = bsd_text.replace(f"{clause_number}. ", "* ")
    commented_bsd = textwrap.indent(
        f"Copyright Made Up Ltd.\nAll rights reserved.\n{bsd_text}", "// "
    )
    respelled_mit = (
        TEXTS["MIT"].replace("sublicense", "sub-licence").replace(" and ", " & ")
    )
    documents = [
        (1, commented_bsd.replace("\n", "\r\n")),
        (2, f"THE MIT LICENCE (MIT)\n© Somebody\n{respelled_mit.upper()}"),
        (3, TEXTS["MIT"].replace("without restriction", "with restriction")),
        (4, f"{random_text(0, 30_000)}\n{TEXTS['MIT']}"),
        (
            5,
            f"{random_text(0, 30_000)}\nReleased under the MIT License.\n# Licensed under CC BY-NC 4.0",
        ),
        (6, "Not released under the MIT License."),
        *[(7, "Words.\nAll rights reserved.")] * 2,
        (8, None),
        (9, ""),
        (10, "Copyright 2020 Nobody\n***"),
        (None, TEXTS["ISC"]),
    ]
    result_df = scan_licences(texts(documents), build_standard_catalogue(spark))
    assert collect_sorted(
        result_df.selectExpr("doc_id", "digest IS NULL", "licence", "notices")
    ) == [
        (1, False, "BSD-3-Clause", []),
        (2, False, "MIT", []),
        (3, False, None, []),
        (4, False, None, []),
        (5, False, None, ["CC-BY-NC-4.0", "MIT"]),
        (6, False, None, []),
        (7, False, None, ["LicenseRef-All-Rights-Reserved"]),
        *[(doc_id, True, None, []) for doc_id in (8, 9, 10)],
        (None, False, "ISC", []),
    ]


def test_loads_catalogue_from_files_and_handles_empty_inputs(spark, texts, tmp_path):
    for name in ("Made-Up-2.0", "Made-Up-1.0"):
        (tmp_path / f"{name}.txt").write_text("Do as you\nplease.")
    catalogue_df = read_licences(spark, str(tmp_path))
    documents_df = texts([(1, "do AS you please")])
    assert collect_sorted(scan_licences(documents_df, catalogue_df), "licence") == [
        ("Made-Up-1.0",)
    ]
    assert collect_sorted(
        scan_licences(documents_df, catalogue_df.limit(0)), "licence"
    ) == [(None,)]
    assert scan_licences(texts([]), catalogue_df).collect() == []
