import re
import textwrap
from importlib import resources

from dawnpost.llm import licenses
from dawnpost.llm.known_licenses import ALL_RIGHTS_RESERVED, read_licenses
from dawnpost.llm.licenses import scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
)
from tests.support import get_query_plan

COLUMNS = ["text_license", "licenses"]


def full_text(name):
    return (
        resources.files("dawnpost.llm")
        .joinpath(f"license_texts/{name}.txt")
        .read_text()
    )


def test_only_insignificant_differences_are_ignored(spark):
    mit = full_text("MIT")
    bsd = full_text("BSD-3-Clause")
    commented = textwrap.indent(textwrap.fill(mit, 41), " * ").replace("\n", "\r\n")
    bulleted = re.sub(r"(?m)^\d\.", "*", bsd).replace("HOLDER OR", "OWNER OR")
    cases = {
        # The copyright holders are fictitious.
        f"MIT License\n\nCopyright (c) 2021 Mara Quill\n\n{mit}": ("MIT", ["MIT"]),
        f"/* © 1999 Quill & Co\r\n{commented} */": ("MIT", ["MIT"]),
        mit.upper()
        .replace("SUBLICENSE", "sub-licence")
        .replace(" AND ", " & "): ("MIT", ["MIT"]),
        f"(C) 2020 Quill. All rights reserved.\n{bulleted}": (
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        mit.replace("free of charge", "for a fee"): (None, []),
        f"{mit}\nThe Software shall be used for good.": (None, []),
        "// SPDX-License-Identifier: MPL-2.0": ("MPL-2.0", ["MPL-2.0"]),
        "intro\n\nThis work is licensed under the GNU\nGeneral Public Licence, version 3.\n\nend": (
            None,
            ["GPL-3.0"],
        ),
        f"All rights reserved.\n{generate_text(50_000, 1)}\nLicensed under CC BY-NC 4.0.": (
            None,
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        "It is not released under the MIT License.": (None, []),
        "Copyright 2020 Quill": (None, []),
        "Copyright 2020 Acme Inc. Licensed under the MIT License.": ("MIT", ["MIT"]),
        f"Copyright Quill Co., Ltd.\n2020 <legal@example.org> {mit}": ("MIT", ["MIT"]),
        f"Copyright 2020 Quill\nNo use on Sundays.\n\n{mit}": (None, []),
        "# SPDX-License-Identifier: GPL-3.0-or-later": (
            "GPL-3.0-or-later",
            ["GPL-3.0-or-later"],
        ),
        "GPL-2.0-only": ("GPL-2.0-only", ["GPL-2.0-only"]),
    }
    rows = with_edge_case_rows(cases) + [(None, mit)] * 2
    cases[mit] = "MIT", ["MIT"]
    result = scan_licenses(create_documents_df(spark, rows, "licenses"))
    assert_adds_columns(
        result, COLUMNS, [(n, *cases.get(text, (None, []))) for n, text in rows]
    )
    assert "Python" not in get_query_plan(result)


def test_long_licenses_are_matched_on_full_text(spark):
    names = [
        "Apache-2.0",
        "MPL-1.1",
        "MPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
    ]
    names += ["GFDL-1.3", "CC0-1.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"]
    cases = {}
    for name, text in zip(names, map(full_text, names)):
        cases[text] = name
        cases[textwrap.indent(text.upper(), "# ").replace("\n", "\r\n")] = name
        cases[re.split("END OF TERMS AND CONDITIONS|ADDENDUM:", text)[0]] = name
        # The added clause is fictitious.
        cases[f"{text}\nNo use on Sundays."] = None
    result = scan_licenses(create_documents_df(spark, list(enumerate(cases))))
    assert_adds_columns(result, ["text_license"], enumerate(cases.values()))


def test_all_licenses_match_regardless_of_line_wrapping(spark):
    cases = {}
    for file in resources.files("dawnpost.llm").joinpath("license_texts").iterdir():
        paragraphs = [
            " ".join(paragraph.split())
            for paragraph in re.split(r"\n\s*\n", file.read_text())
        ]
        cases[" ".join(paragraphs)] = name = file.name.removesuffix(".txt")
        for width in (31, 60, 72, 100, 10**6):
            wrapped = (
                textwrap.fill(paragraph, width, break_long_words=False)
                for paragraph in paragraphs
            )
            cases[text := "\n\n".join(wrapped)] = name
            # The added clause is fictitious.
            cases[text.replace("\n\n", "\n\nNo use on Sundays.\n\n", 1)] = None
    result = scan_licenses(create_documents_df(spark, list(enumerate(cases))))
    assert_adds_columns(result, ["text_license"], enumerate(cases.values()))
    assert len(set(cases.values()) - {None}) == 15


def test_custom_license_list_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 1)
    for name, text in {
        "B": "Do as you like.",
        "A": "DO AS YOU LIKE",
        "Void": "!",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    licenses_df = read_licenses(spark, str(tmp_path))
    licenses_df = licenses_df.union(
        spark.createDataFrame([(None, "x"), ("Null", None)], "a string, b string")
    )
    result = scan_licenses(
        create_documents_df(spark, [(1, "do as\nyou like"), (2, ""), (3, "x")]),
        licenses_df,
    )
    assert_adds_columns(
        result, COLUMNS, [(1, "A", ["A", "B"]), (2, None, []), (3, None, [])]
    )


def test_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
