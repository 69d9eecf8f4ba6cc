"""Test phrase matching against a brute-force scan and expression parsing against expression tree evaluation."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderpulse.llm import jobs, jobs_sql
from orderpulse.llm.licenses.catalogue import (
    LICENSE_FAMILIES,
    UNKNOWN_FAMILY,
    LicenseFamily,
)
from orderpulse.llm.licenses.expressions import parse_expression
from orderpulse.llm.licenses.scan import (
    build_license_inventory,
    filter_by_license,
    with_licenses,
)
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import documents, generate_text, run_sql, add_conflicting_columns

SPDX_TAG = "SPDX-License-Identifier:"

# Synthetic license notices as (text, expected expressions, expected score).
NOTICES = [
    ("Nothing to see, and no license by any general public.", [], 0.0),
    ("Released under the MIT License.", ["mit"], 0.1),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], 0.85),
    ("The GNU Lesser General Public License applies.", ["lgpl"], 0.5),
    (
        "The GNU General Public License, version 2 or later, or (at your option) the MIT license.",
        ["gpl OR mit"],
        0.1,
    ),
    (
        "Under the Apache License 2.0 and the Mozilla Public License.",
        ["apache AND mpl"],
        0.4,
    ),
    (
        "GPLv2 with the Classpath Exception or CC BY-NC",
        ["gpl WITH classpath-exception OR cc-by-nc"],
        0.45,
    ),
    (
        "The code has the MIT License. Or so they say. All rights reserved.",
        ["mit", "reserved"],
        1.0,
    ),
    ("A classpath exception alone says nothing.", [], 0.0),
    (
        "Under the GPLv2, the MIT License or the Apache License.",
        ["gpl OR mit OR apache"],
        0.1,
    ),
    (
        "Under the GPLv2, the MIT License and the Apache License.",
        ["gpl AND mit AND apache"],
        0.6,
    ),
    (
        "CC BY-SA, GPLv3 with the font exception and/or CC0",
        ["cc-by-sa OR gpl WITH font-exception OR public-domain"],
        0,
    ),
    ("MIT License, all rights reserved", ["mit AND reserved"], 1.0),
    ("GPLv2/MIT licence", ["gpl OR mit"], 0.1),
    ("It is not licensed under the GNU GPL or the Mozilla Public License.", [], 0.0),
    ("No longer under the GPLv3, but under the MIT License.", ["mit"], 0.1),
    ("Not covered by the MIT License, all rights reserved.", ["reserved"], 1.0),
    ("We are not under pressure. GPLv3 applies.", ["gpl"], 0.6),
    (
        '<a href="https://creativecommons.org/licenses/by-nc-sa/4.0/">terms</a>',
        ["cc-by-nc-sa"],
        0.86,
    ),
    ("Creative Commons Attribution-Non-Commercial-NoDerivs 3.0", ["cc-by-nc-nd"], 0.88),
    (
        "GPLv3 <https://www.gnu.org/licenses/gpl-3.0.html> or the MIT license",
        ["gpl OR mit"],
        0.1,
    ),
    ("MIT License (https://www.gnu.org/licenses/agpl.html)", ["mit", "agpl"], 0.7),
    ("© Tous droits réservés.", ["reserved"], 1.0),
    (f"/* {SPDX_TAG} GPL-2.0+ OR MIT */ int x;", ["GPL-2.0+ OR MIT"], 0.1),
    (
        f"# {SPDX_TAG} (MIT or AGPL-3.0-only) and MPL-2.0\nOR ISC",
        ["(MIT OR AGPL-3.0-only) AND MPL-2.0"],
        0.4,
    ),
    (f"<!-- {SPDX_TAG} CC-BY-NC-4.0 OR MIT-->", ["CC-BY-NC-4.0 OR MIT"], 0.1),
    (
        f"({SPDX_TAG} GPL-2.0-only WITH Linux-syscall-note) says the file.",
        ["GPL-2.0-only WITH Linux-syscall-note"],
        0.45,
    ),
    (
        f"{SPDX_TAG} GPL-3.0 WITH Homemade-exception",
        ["GPL-3.0 WITH Homemade-exception"],
        0.6,
    ),
    (f"{SPDX_TAG} LicenseRef-Ours", ["LicenseRef-Ours"], UNKNOWN_FAMILY.restriction),
    (f"{SPDX_TAG} (MIT OR", ["(MIT OR"], UNKNOWN_FAMILY.restriction),
    (f"{SPDX_TAG} MIT AND OR ISC", ["MIT AND OR ISC"], UNKNOWN_FAMILY.restriction),
    (SPDX_TAG, [""], UNKNOWN_FAMILY.restriction),
    ("MIT follows no tag, and an SPDX license identifier needs a colon.", [], 0.0),
    (f"{SPDX_TAG} MIT and the rest is prose", ["MIT"], 0.1),
    (f"{SPDX_TAG} gpl or isc and Homemade", ["gpl OR isc AND Homemade"], 0.6),
    (
        f"{SPDX_TAG} DocumentRef-ours:LicenseRef-1 OR MIT",
        ["DocumentRef-ours:LicenseRef-1 OR MIT"],
        0.1,
    ),
    (
        '{"name": "left", "license": "(GPL-2.0 OR Apache-2.0)"}',
        ["(GPL-2.0 OR Apache-2.0)"],
        0.15,
    ),
    ("[package]\nlicense = 'GPL-3.0-only'", ["GPL-3.0-only"], 0.6),
    ("---\r\nlicense: cc-by-nc-4.0\r\n---", ["cc-by-nc-4.0"], 0.85),
    ("License-Expression: MIT AND MPL-2.0", ["MIT AND MPL-2.0"], 0.4),
    ("Driving licence: none. License: MIT graduates need one. License:", [], 0.0),
    ("License: CC BY 4.0", ["cc-by"], 0.2),
    (
        "# Under the GNU General Public License or\n# the MIT License",
        ["gpl OR mit"],
        0.1,
    ),
    (
        " * the GNU General Public License as published by the Free\n * Software Foundation; either version 2 of the\n"
        " * License, or (at your option) any later version, or the Apache License",
        ["gpl OR apache"],
        0.15,
    ),
    (
        "// Copyright 2009 Acme. All rights reserved.\n// Use is governed by a BSD-style\n// license.",
        ["bsd"],
        0.1,
    ),
    (f"© Acme. All rights reserved.\n{SPDX_TAG} GPL-2.0", ["GPL-2.0"], 0.6),
    (
        f"© Acme. All rights reserved.\n{SPDX_TAG} LicenseRef-Acme",
        ["reserved", "LicenseRef-Acme"],
        1.0,
    ),
    (
        "Copyright Acme. All rights reserved. Not under the MIT License.",
        ["reserved"],
        1.0,
    ),
    (
        "Copyright Acme. Proprietary and confidential. Parts have the MIT License.",
        ["reserved", "mit"],
        1.0,
    ),
    (
        f"Copyright Acme. All rights reserved. {'Far away. ' * 20}One font has the MIT License.",
        ["reserved", "mit"],
        1,
    ),
    ("All rights reserved. One font has the MIT License.", ["reserved", "mit"], 1.0),
]


def reference_phrase_matches(text: str) -> tuple[int, list[tuple]]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), sorted(
        (phrase, position, family.label)
        for family in LICENSE_FAMILIES
        for phrase in family.phrases
        for position in range(len(words))
        if words[position : position + len(phrase.split())] == phrase.split()
    )


def test_phrase_detection_matches_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "cc",
        "CC by",
        "by",
        "nc",
        "sa",
        "lesser",
        "General Public",
        "license",
        "all rights",
        "reserved",
        "é",
    ]
    separators = [" ", " ", "-", ",\n ", "_", "\0", "", " "]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(doc_id % 13)
        )
        for doc_id in range(800)
    ]
    actual = collect_sorted(
        with_licenses(documents(spark, enumerate(texts))),
        "doc_id",
        "n_words",
        "phrases",
    )
    expected = [reference_phrase_matches(text) for text in texts]
    assert sum(len(phrases) for _, phrases in expected) > 200
    assert [
        (n_words, sorted(map(tuple, phrases))) for _, n_words, phrases in actual
    ] == expected


def test_extracts_and_scores_notices_and_tags(spark):
    scanned_df = with_licenses(
        documents(spark, enumerate(text for text, *_ in NOTICES)).coalesce(1)
    )
    for (_, statements, score), (text, expected_expressions, expected_score) in zip(
        collect_sorted(scanned_df, "doc_id", "statements", "score"),
        NOTICES,
        strict=True,
    ):
        assert ([statement.expression for statement in statements], score) == (
            expected_expressions,
            pytest.approx(expected_score),
        ), text


def combined(sides: tuple) -> tuple[str, float, str]:
    """Combine two subtrees into (text, score, root operator), adding parentheses only where precedence requires."""
    left, operator, right = sides
    operands = [
        f"({text})" if (child_operator, operator) == ("OR", "AND") else text
        for text, _, child_operator in (left, right)
    ]
    return (
        f" {operator} ".join(operands),
        (min if operator == "OR" else max)(left[1], right[1]),
        operator,
    )


EXPRESSION_LEAVES = [
    ("MIT", 0.1, ""),
    ("MPL-2.0", 0.4, ""),
    ("AGPL-3.0", 0.7, ""),
    ("GPL-2.0 WITH GCC-exception-3.1", 0.45, ""),
]
EXPRESSION_TREES = st.recursive(
    st.sampled_from(EXPRESSION_LEAVES),
    lambda subtrees: st.tuples(subtrees, st.sampled_from(["AND", "OR"]), subtrees).map(
        combined
    ),
)


@settings(max_examples=300, deadline=None)
@given(EXPRESSION_TREES)
def test_shunting_yard_parser_matches_tree_evaluation(tree):
    text, expected_score, _ = tree
    expression, _, restriction, end = parse_expression(
        f"{text} as said".encode(), 0, LICENSE_FAMILIES
    )
    assert (expression, restriction, end) == (
        text,
        pytest.approx(expected_score),
        len(text),
    )


def test_negation_does_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, enumerate(["This is not under", "the GPLv3 or", "MIT License"])
    ).coalesce(1)
    assert collect_sorted(with_licenses(docs_df), "doc_id", "score") == [
        (0, 0.0),
        (1, 0.6),
        (2, 0.1),
    ]


def random_expression(rng: random.Random, depth: int) -> str:
    if not depth or rng.random() < 0.2:
        return rng.choice(["MIT", "GPL", "MPL", "AGPL", "Homemade"])
    text = rng.choice([" and ", " or "]).join(
        random_expression(rng, depth - 1) for _ in range(2)
    )
    return f"({text})" if rng.random() < 0.5 else text


def test_license_filter_matches_boolean_evaluation(spark):
    rng = random.Random(5)
    is_allowed = {
        "MIT": True,
        "GPL": True,
        "MPL": False,
        "AGPL": False,
        "Homemade": False,
    }
    tags = [
        [random_expression(rng, 3) for _ in range(doc_id % 3)] for doc_id in range(600)
    ]
    docs_df = documents(
        spark,
        enumerate(
            "\n".join(f"{SPDX_TAG} {expression}" for expression in doc_tags)
            for doc_tags in tags
        ),
    )
    allowed_ids = [
        doc_id
        for doc_id, doc_tags in enumerate(tags)
        if all(eval(expression, {}, is_allowed) for expression in doc_tags)
    ]
    assert 250 < len(allowed_ids) < 450
    assert collect_sorted(filter_by_license(docs_df, ["mit", "gpl"]), "doc_id") == [
        (doc_id,) for doc_id in allowed_ids
    ]
    assert collect_sorted(
        filter_by_license(docs_df, ["mit", "gpl"], False), "doc_id"
    ) == [(doc_id,) for doc_id in allowed_ids if tags[doc_id]]


def test_license_filter_returns_allowed_rows_unchanged(spark):
    rows = [
        (None, "CC BY"),
        (1, None),
        (2, "GPLv2 with the GCC exception"),
        (3, f"{SPDX_TAG} (MIT"),
        *[(4, "cc0")] * 2,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "statements score")
    expected = [(*row, "clash", "clash") for row in rows if row[0] not in (2, 3)]
    assert (
        collect_sorted(filter_by_license(docs_df, jobs.PERMISSIVE_LICENSES)) == expected
    )
    assert collect_sorted(filter_by_license(docs_df.limit(0), [])) == []
    with pytest.raises(ValueError, match="MIT"):
        filter_by_license(docs_df, ["MIT"])


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "CC"),
        (0, "BY"),
        (1, None),
        (2, ""),
        (3, f"{generate_text(3, 400_000)} cc by"),
        *[(4, "cc by cc by")] * 2,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "row found score Labels"
    ).coalesce(1)
    scanned_df = with_licenses(docs_df)
    assert scanned_df.columns == [
        "doc_id",
        "text",
        "row",
        "found",
        "n_words",
        "phrases",
        "statements",
        "labels",
        "score",
    ]
    unlicensed = [(None, 1, [], 0.0), (0, 1, [], 0.0), (1, 0, [], 0.0), (2, 0, [], 0.0)]
    licensed = [(3, 400_002, ["cc-by"], 0.2), *[(4, 4, ["cc-by"], 0.2)] * 2]
    assert (
        collect_sorted(scanned_df, "doc_id", "n_words", "labels", "score")
        == unlicensed + licensed
    )
    assert collect_sorted(build_license_inventory(scanned_df)) == [
        (None, 0.0, 4, 2),
        ("cc-by", 0.2, 3, 400_010),
    ]
    assert collect_sorted(with_licenses(docs_df.limit(0))) == []


def test_pathological_inputs_parse_within_time_limit(spark):
    n_repeats = 30_000
    texts = [
        f"{SPDX_TAG} {'(' * n_repeats}MIT{')' * n_repeats}",
        f"{SPDX_TAG} MIT AND " * n_repeats,
        "MIT license or " * n_repeats,
        "MIT license" + " " * 10 * n_repeats + "x font exception" * n_repeats,
        "MIT license" + ",https://opensource.org/licenses/MIT" * n_repeats,
        "not under the GPLv2, " * n_repeats + "or MIT license, " * n_repeats,
        "license: MIT or " * n_repeats
        + "MIT license"
        + "\n #" * n_repeats
        + " or\n" * n_repeats
        + "GPLv2",
        "Copyright. All rights reserved. MIT license. " * n_repeats,
    ]
    start_time = time.monotonic()
    scores = collect_sorted(
        with_licenses(documents(spark, enumerate(texts))), "doc_id", "score"
    )
    assert scores == [
        (0, 0.1),
        (1, UNKNOWN_FAMILY.restriction),
        (2, 0.1),
        (3, 0.1),
        (4, 0.1),
        (5, 0.0),
        (6, 0.6),
        (7, 0.1),
    ]
    assert time.monotonic() - start_time < 30


def test_supports_custom_license_families(spark):
    families = [
        LicenseFamily("house", 0.3, ["Réservé à l'équipe"], ["licenseref-house"])
    ]
    docs_df = documents(
        spark,
        [
            (1, "RÉSERVÉ? Non: réservé à L'équipe."),
            (2, f"{SPDX_TAG} LicenseRef-House-2 OR MIT"),
        ],
    )
    expected = [(1, ["house"], 0.3), (2, ["house", "unknown"], 0.3)]
    assert (
        collect_sorted(with_licenses(docs_df, families), "doc_id", "labels", "score")
        == expected
    )


def test_job_matches_reference_sql(spark, medium_dir):
    scanned_df = jobs.license_scan(spark, medium_dir)
    expected = run_sql(medium_dir, jobs_sql.BASE_LICENSE_NOTICES)
    assert_same_rows(scanned_df.select(*expected.column_names), expected)
    label_sets = [
        (set(row.base_labels.split(",")) - {""}, set(row.labels.split(",")))
        for row in scanned_df.collect()
    ]
    assert all(
        base_labels <= all_labels for base_labels, all_labels in label_sets
    ) and any("mit" in all_labels for _, all_labels in label_sets)
