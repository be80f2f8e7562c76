"""Reference texts for licence detection: full licence texts and common notices."""

import json
from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, regexp_replace

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names used in notices, and their versions if any, keyed by base SPDX identifier.
_UNVERSIONED = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Unlicense": "Unlicense",
}
_VERSIONED = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.3"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
}
# SPDX version suffixes for GNU licences, mapped to the equivalent wording in notices.
_LATER_VERSIONS = {"-only": ["only"], "-or-later": ["or later", "or any later version"]}
# Optional Creative Commons terms in addition to attribution.
_CC_USE_TERMS = {"": "", "-NC": "-NonCommercial"}
_CC_ADAPTATION_TERMS = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives"}
# Phrases that introduce a licence notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
    "SPDX-License-Identifier:",
)
# Text after these markers explains how to apply the licence and is often omitted from copies.
_APPENDIX_MARKERS = ("END OF TERMS AND CONDITIONS", "ADDENDUM: How to use this License")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in reference texts, with columns `license` (SPDX identifier) and `text`."""
    rows = [
        {"license": spdx_id, "text": text}
        for spdx_id, text in (*_iter_full_texts(), *_iter_notices())
    ]
    # Use a single JSON literal; a DataFrame built from a list would need Python on the executors.
    rows_array = from_json(
        lit(json.dumps(rows)), "array<struct<license: string, text: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(rows_array))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of `<license>.txt` files into `license` and `text` columns."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(name.alias("license"), col("value").alias("text"))


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    """Yield each full licence text with and without its optional sections.

    For long licences, the appendix is optional. For short ones, the optional sections are the title
    and the "All rights reserved." line that often follows the copyright holder.
    """
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        spdx_id = file.name.removesuffix(".txt")
        body = file.read_text(encoding="utf-8")
        if spdx_id not in _UNVERSIONED:
            for terms, marker, _ in map(body.partition, _APPENDIX_MARKERS):
                if marker:
                    yield from ((spdx_id, terms), (spdx_id, terms + marker))
            yield spdx_id, body
            continue
        name = _UNVERSIONED[spdx_id]
        titles = ("", name, f"The {name}", f"The {name} ({spdx_id})")
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield spdx_id, f"{title}\n{rights_notice}\n{body}"


def _iter_notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield "Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'
    for spdx_id, names in _iter_license_names():
        for prefix, name in product(_NOTICE_PREFIXES, [spdx_id, *names]):
            yield spdx_id, f"{prefix} {name}"
        # These identifiers are unambiguous, so they need no prefix.
        if spdx_id.endswith(tuple(_LATER_VERSIONS)):
            yield spdx_id, spdx_id


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for spdx_id, name in _UNVERSIONED.items():
        yield spdx_id, [f"the {name}"]
    for base_id, (name, versions) in _VERSIONED.items():
        for version in versions:
            variants = product(("", "version "), {version, version.removesuffix(".0")})
            names = [f"the {name} {prefix}{number}" for prefix, number in variants]
            yield f"{base_id}-{version}", names
            for suffix, qualifiers in (
                _LATER_VERSIONS.items() if name.startswith("GNU") else ()
            ):
                yield f"{base_id}-{version}{suffix}", list(
                    map(" ".join, product(names, qualifiers))
                )
    for use, adaptation, version in product(
        _CC_USE_TERMS, _CC_ADAPTATION_TERMS, ("3.0", "4.0")
    ):
        name = f"Creative Commons Attribution{_CC_USE_TERMS[use]}{_CC_ADAPTATION_TERMS[adaptation]}"
        jurisdiction = "International" if version == "4.0" else "Unported"
        yield f"CC-BY{use}{adaptation}-{version}", [
            f"a {name} {version} {jurisdiction} License"
        ]
