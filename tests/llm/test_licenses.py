"""Tests for license scanning and patience alignment. The surrounding prose is synthetic."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placeledger.llm.license_templates import TEMPLATES, Template
from placeledger.llm.licenses import LicenseScanner
from placeledger.llm.patience import align, longest_increasing_subsequence
from placeledger.llm.queries import license_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate,
    make_df,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records

SCANNER = LicenseScanner()
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan(text: str, scanner: LicenseScanner = SCANNER) -> list[dict]:
    return scanner.scan_all(pa.array([text]))[0].as_py()


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        c for n in range(9) for c in combinations(values, n) if list(c) == sorted(c)
    ]
    assert tuple(actual) in increasing and len(actual) == max(map(len, increasing))


@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_alignment_anchors_on_repeated_word_unique_within_gap():
    assert align("A-x-B-x-C", "AxBxC") == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]
    assert align("CAB", "ABC") == [(1, 0), (2, 1)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_each_template_inside_block_comment(template):
    rng = random.Random(12)
    comment_body = "\n * ".join(template.text.upper().strip(".\n").splitlines())
    text = f"İ😀 {generate_prose(rng, 50)}\n/* {comment_body} */\n{generate_prose(rng, 50)}"
    (match,) = scan(text)
    assert (match["license"], match["coverage"]) == (template.license, 1)
    assert text[match["start"] : match["start"] + match["length"]] == comment_body


def test_changed_words_reduce_coverage_until_below_threshold():
    words = re.findall(r"\w+", TEMPLATES[0].text)

    def replace_every_nth_word(step: int) -> str:
        return " ".join(
            "altered" if n % step == 3 else word for n, word in enumerate(words)
        )

    (match,) = scan(replace_every_nth_word(10))
    assert match["coverage"] == pytest.approx(1 - len(words[3::10]) / len(words))
    assert scan(replace_every_nth_word(4)) == []


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Acme License, Version 2.0.",
        "They studied at MIT and have a driving license.",
        "The rights of all who reserved a seat.",
        " ".join(reversed(TEMPLATES[0].text.split())),
    ],
)
def test_similar_text_produces_no_false_positives(text):
    assert scan(text) == []


def test_detects_adjacent_notices_separately():
    lines = [*NOTICES, *NOTICES, *["All rights reserved."] * 500]
    assert [match["license"] for match in scan(" ".join(lines))] == [
        NOTICES[n] for n in lines
    ]


def test_accepts_custom_templates_and_rejects_invalid_ones():
    scanner = LicenseScanner(
        [Template("House", "restricted", "Nur für den Hausgebrauch")], 0.75
    )
    assert [
        match["coverage"] for match in scan("NUR FÜR unseren HAUSGEBRAUCH", scanner)
    ] == [0.75]
    with pytest.raises(ValueError, match="House"):
        LicenseScanner(
            [Template("House", "restricted", "some words", required="others")]
        )


def test_scans_edge_case_and_long_texts_in_spark(spark):
    long_text = generate_prose(random.Random(13), 300_000)
    texts = [*EDGE_CASE_TEXTS, f"{long_text} All rights reserved"]
    *edge_case_matches, (match,) = evaluate(spark, SCANNER.matches(), texts)
    assert (
        edge_case_matches == [[]] * len(EDGE_CASE_TEXTS)
        and match["start"] == len(long_text) + 1
    )
    assert evaluate(spark, SCANNER.matches(), []) == []
    duplicates_df = with_conflicting_columns(
        make_df(spark, [(None, "All rights reserved")] * 2), "matches", "license"
    )
    assert_same_rows(
        duplicates_df.select(SCANNER.matches()[0]["length"]), [(19,), (19,)]
    )


def test_sample_licenses_match_embedded_notices(spark, sample_dir):
    scanned = collect_records(license_scan(spark, sample_dir))
    licenses_by_doc = {row["doc_id"]: set(row["licenses"]) for row in scanned}
    for doc in read_rows(sample_dir, "documents"):
        exact_matches = {name for line, name in NOTICES.items() if line in doc["text"]}
        assert licenses_by_doc[doc["doc_id"]] >= exact_matches
        assert not licenses_by_doc[doc["doc_id"]] or re.search(
            "licen|reserved|CC BY", doc["text"], re.I
        )
    assert set().union(*licenses_by_doc.values()) == set(NOTICES.values())
