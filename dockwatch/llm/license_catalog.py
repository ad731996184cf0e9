"""Catalog of common licenses: full texts (digests for long ones), headers and one-line notices."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# SPDX identifier -> (category, version, aliases used in license notices).
LICENSES = {
    "0BSD": (PERMISSIVE, "", ["Zero-Clause BSD"]),
    "AGPL-3.0": (
        COPYLEFT,
        "3.0",
        ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    ),
    "Apache-2.0": (PERMISSIVE, "2.0", ["Apache License", "Apache"]),
    "BSD-2-Clause": (PERMISSIVE, "", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": (PERMISSIVE, "", ["3-Clause BSD", "New BSD"]),
    "CC-BY-4.0": (PERMISSIVE, "4.0", ["Creative Commons Attribution"]),
    "CC-BY-NC-4.0": (RESTRICTED, "4.0", ["Creative Commons Attribution-NonCommercial"]),
    "CC-BY-ND-4.0": (RESTRICTED, "4.0", ["Creative Commons Attribution-NoDerivatives"]),
    "CC-BY-SA-4.0": (COPYLEFT, "4.0", ["Creative Commons Attribution-ShareAlike"]),
    "CC0-1.0": (PERMISSIVE, "", ["CC0", "CC0 1.0 Universal"]),
    "GFDL-1.2": (COPYLEFT, "1.2", ["GNU Free Documentation License"]),
    "GFDL-1.3": (COPYLEFT, "1.3", ["GNU Free Documentation License"]),
    "GPL-2.0": (COPYLEFT, "2.0", ["GNU General Public License", "GNU GPL", "GPL"]),
    "GPL-3.0": (COPYLEFT, "3.0", ["GNU General Public License", "GNU GPL", "GPL"]),
    "ISC": (PERMISSIVE, "", []),
    "LGPL-2.1": (
        COPYLEFT,
        "2.1",
        ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    ),
    "LGPL-3.0": (
        COPYLEFT,
        "3.0",
        ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    ),
    "MIT": (PERMISSIVE, "", []),
    "MPL-1.1": (COPYLEFT, "1.1", ["Mozilla Public License", "MPL"]),
    "MPL-2.0": (COPYLEFT, "2.0", ["Mozilla Public License", "MPL"]),
    "Zlib": (PERMISSIVE, "", []),
}
ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    RESTRICTED,
    "All rights reserved.",
)

# `canonical_digest` of the published text of each long license. A second entry covers the text up to
# "END OF TERMS AND CONDITIONS", because the appendix on applying the license is often omitted.
FULL_TEXT_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    ("CC0-1.0", "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "153e1672c58e64c97d8f31503b21f70d5a17d9f8836faf583a40e8532d3c0487"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)

NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the catalog of `license`, `category` and `text` or `digest`. Add rows to extend it."""
    rows = [ALL_RIGHTS_RESERVED]
    for spdx_id, (category, version, aliases) in LICENSES.items():
        titles = _title_variants(spdx_id, version, aliases)
        notices = product(NOTICE_SUBJECTS, NOTICE_VERBS, ("", "the", "a"), titles)
        texts = [f"SPDX-License-Identifier: {spdx_id}", *map(" ".join, notices)]
        text_path = Path(__file__).with_name("license_texts") / f"{spdx_id}.txt"
        if text_path.exists():
            body = text_path.read_text(encoding="utf-8")
            headings = ["", f"The {spdx_id} License ({spdx_id})", *titles]
            texts += [f"{heading}\n{body}" for heading in headings]
        rows += [(spdx_id, category, text) for text in texts]
    rows = [(*row, None) for row in rows]
    rows += [
        (spdx_id, LICENSES[spdx_id][0], None, digest)
        for spdx_id, digest in FULL_TEXT_DIGESTS
    ]
    columns = ["license", "category", "text", "digest"]
    return spark.createDataFrame(pa.table(list(zip(*rows)), columns))


def _title_variants(spdx_id: str, version: str, aliases: list[str]) -> list[str]:
    if version:
        versions = {version, version.removesuffix(".0")}
        aliases = [
            " ".join(words)
            for words in product(aliases, ("", "v", "version"), sorted(versions))
        ]
    suffixes = [
        "",
        "License",
        *(["International License"] if spdx_id.startswith("CC-") else []),
    ]
    return [" ".join(words) for words in product([spdx_id, *aliases], suffixes)]
