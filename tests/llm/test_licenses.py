"""Tests for license scanning, checked against edit distances over all word spans. Misspelled notices are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lotwise.llm import queries
from lotwise.llm.licenses import (
    Scanner,
    filter_by_license,
    summarize_licenses,
    scan_licenses,
)
from lotwise.llm.notices import CORE_NOTICES, NOTICES, Notice
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def tokenize(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_spans(text: str, notices) -> list[tuple]:
    words, spans = tokenize(text), []
    ngrams = {
        (a, b): " ".join(word[0] for word in words[a:b])
        for b in range(len(words) + 1)
        for a in range(b)
    }
    for label, phrase, max_edits in notices:
        candidates = {
            bounds: ngram
            for bounds, ngram in ngrams.items()
            if abs(len(ngram) - len(phrase)) <= max_edits
        }
        matched_positions = set()
        for edits, (start, end) in sorted(
            (edit_distance(ngram, phrase), bounds)
            for bounds, ngram in candidates.items()
        ):
            if edits == 0 or (
                edits <= max_edits and matched_positions.isdisjoint(range(start, end))
            ):
                matched_positions.update(range(start, end))
                spans.append(
                    (
                        words[start].start(),
                        words[end - 1].end(),
                        start,
                        label,
                        phrase,
                        edits,
                    )
                )
    return sorted(spans)


def apply_random_edits(phrase: str, num_edits: int, rng: Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:pos]
            + rng.choice(["", "e", "É", " ", "😀", "c"])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def test_seed_and_verify_scan_matches_brute_force():
    rng = Random(1)
    scanner = Scanner(NOTICES)
    edits_seen = set()
    for _ in range(300):
        parts = [
            apply_random_edits(
                rng.choice(NOTICES).phrase.title(), rng.randrange(5), rng
            )
            for _ in range(2)
        ]
        text = "".join(
            rng.choice(["", " ", "a ", "😀, ", " -\n* "]) + part
            for part in [*parts, ""]
        )
        expected = reference_spans(text, NOTICES)
        edits_seen |= {span[-1] for span in expected}
        assert scanner.scan(text.encode()) == (len(tokenize(text)), expected)
    assert edits_seen == {0, 1, 2, 3}


def test_overlap_resolution_and_tie_breaking_match_brute_force():
    rng = Random(2)
    notices = [Notice("x", "ab ab", 1), Notice("y", "a b a", 2), Notice("z", "ab", 1)]
    for text in (
        "".join(rng.choices("aab  ", k=rng.randrange(25))) for _ in range(1000)
    ):
        assert Scanner(notices).scan(text.encode())[1] == reference_spans(text, notices)


def test_notices_do_not_fuzzy_match_other_licenses():
    for notice in NOTICES:
        _, spans = Scanner(NOTICES).scan(notice.phrase.encode())
        assert notice.label in {span.label for span in spans} and {
            span.edits for span in spans
        } == {0}


def test_reports_fuzzy_match_spans_without_false_positives(spark):
    expected_by_text = {
        "😀 Under the GNU Genera1\n * Public Licence.": [
            ("GNU Genera1\n * Public Licence", "gpl", 2)
        ],
        "(CC-BY-NC 4.0)": [("CC-BY", "cc-by", 0), ("CC-BY-NC", "cc-by-nc", 0)],
        f"{generate_text(1, 200_000)} ApacheLicense": [("ApacheLicense", "apache", 1)],
        "submit license forms, acc by noon": [],
        None: [],
    }
    scanned = sorted(
        collect_rows(
            scan_licenses(make_documents(spark, expected_by_text)),
            "doc_id",
            "text",
            "notices",
            "license_score",
        )
    )
    for _, text, spans, _ in scanned:
        assert [
            (text[span["start"] : span["end"]], span["label"], span["edits"])
            for span in spans
        ] == expected_by_text[text]
    assert [score for *_, score in scanned] == pytest.approx(
        [1 - 2 / 26, 1, 1 - 1 / 14, 0, 0]
    )


def test_custom_notices_are_normalized_and_must_be_longer_than_max_edits(spark):
    docs = make_documents(spark, ["for INTERNAL use-only"])
    assert collect_rows(
        scan_licenses(docs, [Notice("closed", "Internal Use Only!")]), "licenses"
    ) == [(["closed"],)]
    assert collect_rows(scan_licenses(docs, []), "n_words", "licenses") == [(4, [])]
    with pytest.raises(ValueError, match="more characters than edits"):
        scan_licenses(docs, [Notice("any", "(c)", 1)])


def test_query_counts_all_exact_matches_of_core_notices(spark, medium_folder, tmp_path):
    texts = pq.read_table(f"{medium_folder}/documents.parquet")["text"].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        "MIT licence, mit_license; éMIT License",
        "cc by " * 20_000,
    ]
    pq.write_table(
        make_documents(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    expected = []
    for doc_id, text in enumerate(texts):
        words = [word[0] for word in tokenize(text)]
        phrases = {label: phrase.split() for label, phrase, _ in CORE_NOTICES}
        matches = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    result = collect_rows(queries.license_notices(spark, str(tmp_path)))
    assert_same_rows([row[:6] for row in result], expected)
    extra_labels = {
        label
        for *_, base, labels, _, _ in result
        for label in set(labels.split(",")) ^ set(base.split(","))
    }
    assert extra_labels == {"", "all-rights-reserved", "cc-by-nc"}


POLICY_TEXTS = [
    "MIT License",
    "MIT Licence",
    "CC BY 4.0",
    "CC BY-NC 4.0",
    "MIT license. All rights reserved",
    "",
    None,
]


@pytest.mark.parametrize(
    "allowed, keep_unmarked, kept",
    [
        ({"mit", "cc-by"}, True, [0, 1, 2, 5, 6]),
        ({"mit"}, False, [0, 1]),
        ((), True, [5, 6]),
        ((), False, []),
    ],
)
def test_filter_keeps_rows_unchanged_only_if_all_licenses_are_allowed(
    spark, plan_of, allowed, keep_unmarked, kept
):
    unique_docs = make_documents(spark, POLICY_TEXTS).withColumns(
        dict.fromkeys(("licenses", "notices", "a.b"), lit("x"))
    )
    docs = unique_docs.union(unique_docs)
    assert_same_rows(
        filter_by_license(docs, allowed, keep_unmarked),
        collect_rows(docs.filter(col("doc_id").isin(kept))),
    )
    assert "Exchange" not in plan_of(
        filter_by_license(unique_docs, allowed, keep_unmarked)
    )
    assert filter_by_license(docs.limit(0), allowed, keep_unmarked).isEmpty()


def test_filter_rejects_unknown_license_label(spark):
    with pytest.raises(ValueError, match="'MIT'"):
        filter_by_license(make_documents(spark, POLICY_TEXTS), {"MIT"})


def test_summary_counts_each_document_once_per_license(spark):
    docs = make_documents(
        spark,
        [*POLICY_TEXTS, *[{"text": "mit license, mit licence", "source": None}] * 2],
    )
    expected = [
        ("web", "mit", 3, 9, 1),
        ("web", "cc-by", 2, 9, 0),
        ("web", "cc-by-nc", 1, 5, 0),
    ]
    expected += [
        ("web", "all-rights-reserved", 1, 5, 0),
        ("web", None, 2, 0, 0),
        (None, "mit", 2, 8, 0),
    ]
    assert_same_rows(summarize_licenses(scan_licenses(docs)), expected)
    assert summarize_licenses(scan_licenses(docs.limit(0))).isEmpty()
