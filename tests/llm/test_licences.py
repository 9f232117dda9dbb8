import pyarrow as pa
import pytest

from marquee.llm import licences
from tests.llm.support import make_corpus, generate_text

# Held-out notices, mapped to the licence family that each must be confirmed as.
NOTICES = {
    "Our code is offered under the Apache License, version 2.0, without warranty.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "The plugin is distributed under the GNU Lesser General Public License v3.": "LGPL",
    "# Server licensed under the GNU Affero General Public License": "AGPL",
    "RELEASED UNDER THE “MIT LICENSE” by Émile": "MIT",
    "Photos are licensed under CC BY-NC 2.0": "CC-BY-NC",
    "Maps are available under CC BY-SA 4.0.": "CC-BY-SA",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    "© 2021 Example Ltd. All Rights Reserved.": "proprietary",
    generate_text(1, 16)
    + " Licensed under the Mozilla Public License. "
    + generate_text(2, 16): "MPL",
}
UNKNOWN_LICENCE_TEXTS = [
    "Licensed under the Frobnitz Community License, Version 7.",
    "Released under the Quux Licence.",
]
NO_LICENCE_TEXTS = [
    "Wir fahren mit dem Rad.",
    "He lost his license in the general election.",
    "The Apache lived there.",
    generate_text(3),
]


@pytest.fixture(scope="module")
def model(spark):
    return licences.fit_licence_model(
        make_corpus(spark, [(i, generate_text(100 + i)) for i in range(100)])
    )


def collect_notices(spark, model, texts) -> list:
    rows = licences.scan_licences(
        make_corpus(spark, list(enumerate(texts))), model
    ).collect()
    return [notices for _, notices in sorted(rows)]


def test_locates_and_confirms_unseen_notices(spark, model):
    texts = [
        f"😀 {generate_text(4, 5_000)}\n{notice}\n{generate_text(5)}"
        for notice in NOTICES
    ]
    actual = {
        text[notice.start : notice.end]: notice.confirmed and notice.family
        for text, notices in zip(texts, collect_notices(spark, model, texts))
        for notice in notices
    }
    assert actual == NOTICES


def test_confirms_multiline_notice_once(spark, model):
    # Synthetic notices with line breaks inside the licence name.
    multiline_notices = {
        "Licensed under the Apache\nLicense, Version 2.0.": "Apache",
        "# Licensed under the GNU Lesser\r\n# General Public License.": "LGPL",
        "Licensed under the Mozilla\nPublic\nLicense.": "MPL",
        "All\nrights\nreserved.": "proprietary",
    }
    texts = [
        f"😀 {generate_text(4)}\n{notice}\n{generate_text(5)}"
        for notice in multiline_notices
    ]
    actual = [
        [
            (text[notice.start : notice.end], notice.confirmed and notice.family)
            for notice in notices
        ]
        for text, notices in zip(texts, collect_notices(spark, model, texts))
    ]
    assert actual == [[item] for item in multiline_notices.items()]


def test_does_not_merge_adjacent_notices_or_documents(model):
    texts = [
        "Released under the MIT License.\nAll rights reserved.",
        "Licensed under the Mozilla",
        "Public License.",
    ]
    notices_per_text = model.notices(pa.array(texts), 0.8).to_pylist()
    families = [
        [notice["family"] for notice in notices if notice["match"] >= 0.8]
        for notices in notices_per_text
    ]
    assert families == [["MIT", "proprietary"], [], []]


def test_unrecognised_licences_are_unknown_and_plain_text_has_no_confirmed_notices(
    spark, model
):
    assert [
        [notice.family for notice in notices]
        for notices in collect_notices(spark, model, UNKNOWN_LICENCE_TEXTS)
    ] == [["unknown"]] * 2
    assert not any(
        notice.confirmed
        for notices in collect_notices(spark, model, NO_LICENCE_TEXTS)
        for notice in notices
    )


def test_edge_case_documents_have_no_notices(odd):
    rows = licences.scan_licences(odd, licences.fit_licence_model(odd)).collect()
    assert [row.notices for row in rows] == [[]] * odd.count()


def test_empty_corpus_returns_no_rows(empty):
    assert (
        licences.scan_licences(empty, licences.fit_licence_model(empty)).collect() == []
    )
