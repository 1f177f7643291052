"""Tests for license notices, SPDX tags and SPDX expressions."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from callsift.llm import queries, queries_sql
from callsift.llm.license_expressions import (
    LicenseCategory,
    evaluate,
    normalize_identifier,
    terms_of,
)
from callsift.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, VERY_LONG_TEXT
from tests.support import (
    assert_same_rows,
    dataset_path,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)

LICENSE_RANKS = {
    "CC0-1.0": 0,
    "MIT": 1,
    "MPL-2.0": 2,
    "GPL-3.0+": 3,
    "CC-BY-NC-4.0": 4,
    "Homemade": 5,
}
# Each level is an OR of ANDs, so only nested expressions need parentheses.
LICENSE_TREES = st.recursive(
    st.sampled_from(list(LICENSE_RANKS)),
    lambda children: st.lists(
        st.lists(children, min_size=1, max_size=3), min_size=1, max_size=3
    ),
)


def spelled(tree) -> str:
    if isinstance(tree, str):
        return tree
    return (
        "("
        + " OR ".join(" and ".join(map(spelled, conjunction)) for conjunction in tree)
        + ")"
    )


def worked_out(tree) -> int:
    if isinstance(tree, str):
        return LICENSE_RANKS[tree]
    return min(max(map(worked_out, conjunction)) for conjunction in tree)


@given(LICENSE_TREES)
def test_and_binds_tighter_than_or(tree):
    assert evaluate(spelled(tree)).terms == worked_out(tree)


@pytest.mark.parametrize(
    ("expression", "terms", "labels"),
    [
        (
            "GPL-2.0-only WITH Classpath-exception-2.0",
            LicenseCategory.WEAK_COPYLEFT,
            {"gpl-2"},
        ),
        ("GPL-2.0 WITH Font-exception-2.0", LicenseCategory.COPYLEFT, {"gpl-2"}),
        (
            "AGPL-3.0 AND GPL-3.0 WITH GCC-exception-3.1",
            LicenseCategory.COPYLEFT,
            {"agpl-3", "gpl-3"},
        ),
        (
            "(MIT OR GPL-2.0) AND LGPL-2.1",
            LicenseCategory.WEAK_COPYLEFT,
            {"mit", "gpl-2", "lgpl-2.1"},
        ),
        pytest.param(
            "(" * 5_000 + "ISC" + ")" * 5_000,
            LicenseCategory.PERMISSIVE,
            {"isc"},
            id="deep",
        ),
    ],
)
def test_evaluates_expressions(expression, terms, labels):
    assert evaluate(expression)[:2] == (terms, labels)


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "MIT ISC", "(MIT", "MIT)", "()", "(A OR B) WITH C", "?"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_tags_and_notices_use_the_same_labels():
    assert [normalize_identifier(name) for name in ("apache-2.0", "cc-by-nc-4.0")] == [
        "apache-2",
        "cc-by-nc",
    ]
    assert LicenseCategory.UNKNOWN not in set(map(terms_of, NOTICES.values()))


def test_notice_positions_match_brute_force(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY-NC cc by nc\ncc_by_nc",
        "cc cc by by nc, acc by nc, cc by nce, écc by nc, cc by nc",
        "naïve 🙂 UNDER the\r\n\tMIT--license; Apache License, Version 2.0, version 20",
        f"{VERY_LONG_TEXT} under the mit license",
    ]
    scanned_df = scan_licenses(documents(enumerate(texts)))
    assert "Exchange" not in physical_plan(scanned_df)
    for row in scanned_df.collect():
        lowercased = (texts[row.doc_id] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        first_words = {phrase.split()[0] for phrase in NOTICES}
        expected = [
            (position, phrase, label)
            for position, word in enumerate(words)
            if word in first_words
            for phrase, label in NOTICES.items()
            if words[position : position + len(phrase.split())] == phrase.split()
        ]
        assert (row.n_words, sorted(row.notices)) == (len(words), expected)


def test_combines_matches_into_license_category(documents):
    cases = {
        "é /* SPDX-License-Identifier: MIT OR GPL-3.0 */ GNU General Public License version 3": (
            (["gpl-3", "mit"], "permissive", 1.0)
        ),
        "<!-- SPDX-License-Identifier: MIT -->\nSPDX-License-Identifier: MPL-2.0.": (
            (["mit", "mpl-2"], "weak_copyleft", 1.0)
        ),
        "SPDX-License-Identifier: MIT\nPictures: CC BY-NC": (
            (["cc-by-nc", "mit"], "restricted", 1.0)
        ),
        "All rights reserved. Under the MIT license.": (
            (["all-rights-reserved", "mit"], "permissive", 0.8)
        ),
        "All rights reserved.": (["all-rights-reserved"], "reserved", 0.8),
        "SPDX-License-Identifier: MIT. And the text goes on.": (
            ["mit"],
            "permissive",
            1.0,
        ),
        "SPDX-License-Identifier: (ISC AND GPL-2.0+) Copyright 2020, see a/b": (
            (["gpl-2", "isc"], "copyleft", 1.0)
        ),
        "SPDX-License-Identifier: MIT, GPL-3.0": ([], "unknown", 0.4),
        "SPDX-License-Identifier: MIT GPL-3.0": ([], "unknown", 0.4),
        "GNU General Public License v3.0": (["gpl-3"], "copyleft", 0.8),
        "SPDX-License-Identifier": ([], "unknown", 0.4),
        "nothing here": ([], None, 0.0),
    }
    scanned_df = scan_licenses(documents(enumerate(cases)))
    actual = collect_sorted_tuples(
        scanned_df, "doc_id", "labels", "terms", "confidence"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_duplicates_null_ids_and_empty_input(documents):
    scanned_df = scan_licenses(documents([(1, "a b"), (1, "a b"), (None, None)]))
    assert collect_sorted_tuples(scanned_df, "doc_id", "n_words") == [
        (None, 0),
        (1, 2),
        (1, 2),
    ]
    assert collect_sorted_tuples(scan_licenses(documents([]))) == []


def test_query_matches_reference_sql(spark):
    expected = run_sql(queries_sql.BASE_NOTICE_POSITIONS, dataset_path("sf0.01"))
    actual = queries.license_scan(spark, dataset_path("sf0.01")).select(
        *expected.column_names
    )
    assert_same_rows(actual.toArrow(), expected)
