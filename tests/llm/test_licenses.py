"""Tests for license detection. Copyright holders are fictional, and some license texts are deliberately altered."""

import random
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from riskloom.llm.license_catalog import built_in_catalog, read_catalog
from riskloom.llm.licenses import scan_licenses
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import BLANK_TEXTS, make_documents_df

CATALOG_SCHEMA = "license string, text string"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
MIT, BSD = (
    files("riskloom.llm").joinpath(f"license_texts/{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)


def test_matching_ignores_only_insignificant_differences(spark, capsys):
    body = MIT.split("\n\n", 2)[2]
    rewrapped = textwrap.fill(
        body.replace("sublicense", "sub-licence").replace('"', "“"),
        18,
        break_long_words=False,
    )
    comment = textwrap.indent(
        f"Copyright © 2021 Example Ltd.\nAll rights reserved.\n{rewrapped}".upper(),
        " * ",
    )
    cases = [
        (
            MIT.replace("<year> <copyright holders>", "1999-2024 A. Person"),
            "MIT",
            ["MIT"],
        ),
        (comment.replace("\n", "\r\n"), "MIT", ["MIT"]),
        (
            re.sub(r"(?m)^\d\.", "*", BSD).replace("HOLDER OR", "OWNER OR"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (body.replace("free of charge", "for a fee"), None, []),
        (body + "The Software shall be used for good.", None, []),
        ("Released under the MIT Licence", "MIT", ["MIT"]),
        (
            "Intro\n\nThis work is licensed under the\nGNU General Public License, version 3.\n\nEnd",
            None,
            ["GPL-3.0"],
        ),
        (
            "# SPDX-License-Identifier: ISC\ncode\nLicensed under CC BY-NC 4.0.",
            None,
            ["CC-BY-NC-4.0", "ISC"],
        ),
        ("filler\n" * 200_000 + "All rights reserved.", None, [ALL_RIGHTS_RESERVED]),
        (" ".join(["Copyright (c) 2020 Example Inc.", *body.split()]), "MIT", ["MIT"]),
        (f"Copyright 2020 A. Person. All rights reserved.\n\n{body}", "MIT", ["MIT"]),
        ("Copyright 2020 Acme. Licensed under the MIT License.", "MIT", ["MIT"]),
        (
            "Copyright 2020 Acme. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            [ALL_RIGHTS_RESERVED],
        ),
        (
            "// SPDX-License-Identifier: GPL-3.0-or-later",
            "GPL-3.0-or-later",
            ["GPL-3.0-or-later"],
        ),
        ("Copyright 2020 Acme. It is not licensed under the MIT License.", None, []),
        ("This is not released under the MIT License.", None, []),
        *((blank, None, []) for blank in BLANK_TEXTS),
    ]
    result = scan_licenses(
        make_documents_df(spark, enumerate(text for text, *_ in cases)),
        built_in_catalog(spark),
    )
    expected = [
        (doc_id, text_license, licenses, bool(licenses))
        for doc_id, (_, text_license, licenses) in enumerate(cases)
    ]
    assert (
        to_sorted_tuples(result, "doc_id", "text_license", "licenses", "has_license")
        == expected
    )
    result.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the licence texts of a Debian system",
)
def test_long_licenses_are_matched_by_digest(spark):
    names = {
        row.license for row in built_in_catalog(spark).where("text IS NULL").collect()
    }
    file_names = {
        name: re.sub(r"(?<=GPL-\d)\.0|-1\.0-Perl", "", name) for name in names
    }
    assert len(file_names) == 13
    cases = []
    for name, file_name in file_names.items():
        text = (SYSTEM_LICENSES_DIR / file_name).read_text()
        filled_in = text.replace(
            "[yyyy] [name of copyright owner]", "2024 Example Ltd."
        ).replace("icense", "icence")
        terms_only = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (text, name),
            (f"Copyright (c) 2020 A. Person\n{textwrap.indent(filled_in, '# ')}", name),
        ]
        cases += [(terms_only, name), (text.replace(" not ", " ", 1), None)]
    result = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases)),
        built_in_catalog(spark),
    )
    assert to_sorted_tuples(result, "doc_id", "text_license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]


def test_scan_matches_reference_string_comparison(spark):
    rng = random.Random(9)
    license_texts = {
        "Short": "use it",
        "Long": "use it as you like",
        "Owner": "the owner may",
    }
    fragments = [
        *license_texts.values(),
        "USE, it!",
        "as you like",
        "The holder may.",
        "Copyright 2020 Acme. Use it",
        "x",
    ]
    lines = [fragment + ending for fragment in fragments for ending in ("\n", "\n\n")]
    texts = ["".join(rng.choices(lines, k=rng.randrange(4))) for _ in range(300)]

    def normalize(text: str) -> str:
        return re.sub(r"copyright 2020 acme|\W", "", text.lower()).replace(
            "owner", "holder"
        )

    def match_licenses(text: str) -> list[str]:
        return [
            name
            for name, license_text in license_texts.items()
            if normalize(license_text) == normalize(text)
        ]

    expected = []
    for doc_id, text in enumerate(texts):
        licenses = {
            name
            for segment in (text, *text.split("\n\n"), *text.split("\n"))
            for name in match_licenses(segment)
        }
        expected.append(
            (doc_id, min(match_licenses(text), default=None), sorted(licenses))
        )
    result = scan_licenses(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, CATALOG_SCHEMA, license_texts.items()),
    )
    assert to_sorted_tuples(result, "doc_id", "text_license", "licenses") == expected


def test_catalog_accepts_reported_digest_in_place_of_text(spark):
    docs = make_documents_df(
        spark, [(1, "Own terms."), (2, "OWN\nTERMS"), (3, "other terms")]
    )
    digest = (
        scan_licenses(docs, make_df(spark, CATALOG_SCHEMA, []))
        .where("doc_id = 1")
        .first()
        .canonical_sha256
    )
    catalog = make_df(
        spark,
        f"{CATALOG_SCHEMA}, canonical_sha256 string",
        [("Own", None, digest), ("Blank", None, None)],
    )
    assert to_sorted_tuples(scan_licenses(docs, catalog), "doc_id", "text_license") == [
        (1, "Own"),
        (2, "Own"),
        (3, None),
    ]


def test_ties_duplicates_and_nulls(spark):
    catalog = make_df(
        spark,
        CATALOG_SCHEMA,
        [
            ("B", "Own terms"),
            ("A", "own terms!"),
            (None, "other"),
            ("C", None),
            ("D", "-"),
        ],
    )
    docs = make_documents_df(
        spark,
        [
            (1, "own terms"),
            (1, "own terms"),
            (1, "other"),
            (None, "OWN TERMS"),
            (2, ""),
        ],
    )
    expected = [
        (None, "A", ["A", "B"]),
        (1, None, []),
        (1, "A", ["A", "B"]),
        (2, None, []),
    ]
    assert (
        to_sorted_tuples(
            scan_licenses(docs, catalog), "doc_id", "text_license", "licenses"
        )
        == expected
    )


def test_catalog_from_directory_and_empty_tables(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\nas you like.")
    docs = make_documents_df(spark, [(1, "use it as you like")])
    catalog = read_catalog(spark, str(tmp_path))
    assert to_sorted_tuples(scan_licenses(docs, catalog), "text_license") == [
        ("Own-1.0",)
    ]
    assert to_sorted_tuples(
        scan_licenses(docs, make_df(spark, CATALOG_SCHEMA, [])), "has_license"
    ) == [(False,)]
    assert scan_licenses(make_documents_df(spark, []), catalog).isEmpty()
