"""Licence catalogs: DataFrames of ``license`` (an SPDX identifier) and either ``text`` or its ``canonical_sha256``."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fragments that are combined to generate common one-line licence notices.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Content is",
    "Text is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
)
_NOTICE_ARTICLES = ("", "the", "a", "the terms of the")

# Common aliases for each SPDX identifier.
_LICENSE_ALIASES = {
    "Apache-2.0": ("Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
    "MPL-2.0": (
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    "Unlicense": ("Unlicense",),
}
# Names, variants and versions of the GNU and Creative Commons attribution licences.
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
}
_GNU_SUFFIXES = ("", "-only", "-or-later")
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Standard notices that cannot be generated from the fragments above.
_NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Canonical digests of the long licences, computed by ``scan_licenses`` from the texts that Debian distributes.
# Where a licence has a second digest, it excludes the appendix after "END OF TERMS AND CONDITIONS".
_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8"),
    ("GPL-1.0", "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "153e1672c58e64c97d8f31503b21f70d5a17d9f8836faf583a40e8532d3c0487"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog from short permissive licence texts, digests of long licences and standard notices."""
    rows = [
        (spdx_id, text, None)
        for spdx_id, text in (*_full_texts(), *_NOTICES.items(), *_one_line_notices())
    ]
    rows += [(spdx_id, None, digest) for spdx_id, digest in _DIGESTS]
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["license", "text", "canonical_sha256"])
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from a directory with one file per licence, named by SPDX id, e.g. ``GPL-3.0-only.txt``."""
    spdx_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        spdx_id.alias("license"), F.col("value").alias("text")
    )


def _full_texts() -> Iterator[tuple[str, str]]:
    """Yield each bundled licence text with and without its title line."""
    for file in resources.files(__package__).joinpath("license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        yield from product(
            [file.name.removesuffix(".txt")], [text, text.partition("\n")[2]]
        )


def _one_line_notices() -> Iterator[tuple[str, str]]:
    for spdx_id, aliases in _license_names():
        is_gnu = spdx_id.partition("-")[0] in _GNU_LICENSES
        for tag in (spdx_id + suffix for suffix in (_GNU_SUFFIXES if is_gnu else [""])):
            yield tag, f"SPDX-License-Identifier: {tag}"
        for fragments in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, aliases
        ):
            yield spdx_id, " ".join(fragments)
            if "License" not in fragments[-1]:
                yield spdx_id, " ".join((*fragments, "License"))


def _license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _LICENSE_ALIASES.items()
    for acronym, (full_name, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = (
                f"{acronym} {version}",
                f"{acronym} v{short_version}",
                f"{full_name} v{version}",
                f"{full_name}, version {short_version}",
            )
            yield f"{acronym}-{version}", aliases
    for variant, (version, jurisdiction) in product(_CC_VARIANTS, _CC_VERSIONS.items()):
        full_name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in variant.split('-'))} {version}"
        yield f"CC-{variant}-{version}", (
            f"CC {variant} {version}",
            full_name,
            f"{full_name} {jurisdiction}",
        )
