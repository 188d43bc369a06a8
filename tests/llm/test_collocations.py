"""Tests for collocation mining, checked against brute-force phrase counts in pure Python."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from lotwise.llm import queries, statements
from lotwise.llm.collocations import (
    PhraseCounts,
    count_phrases,
    score_collocations,
    top_collocations,
)
from lotwise.llm.occurrences import block_groups, word_occurrences
from lotwise.runtime.scratch import Scratch
from tests.llm.corpora import make_documents, edge_case_rows
from tests.support.compare import assert_same_rows, connect, collect_rows


def reference_counts(rows: list[dict], max_words: int) -> Counter:
    counts = Counter()
    for row in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (row["text"] or "").encode().lower().decode()
        ):
            words, lang = (
                re.findall(r"[^\x20\x09]+", segment),
                row.get("lang", "en") or "und",
            )
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + length]))
                    for i in range(len(words) - length + 1)
                )
    return counts


def reference_scores(counts: Counter, min_count: int, covered_pct: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    totals, covered, scored = Counter(), set(), []
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    for (lang, words), count in candidates.items():
        subphrases = {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        } - {words}
        covered |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= covered_pct * counts[lang, subphrase]
        }
    for lang, words in candidates.keys() - covered:
        count, n = counts[lang, words], totals[lang]
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        weakest_split = min(
            (1000 * count * n // (left * right), split, left, right)
            for split, left, right in splits
        )
        scored.append((lang, " ".join(words), count, *weakest_split, n))
    return scored


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = Random(1)
    parts = [
        "a ",
        "A\t",
        "b  ",
        "é ",
        "É ",
        "c",
        "😀 ",
        " ",
        ". ",
        "\x0b",
        "one two three four five ",
    ]
    texts = ("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400))
    return edge_case_rows() * 3 + [
        {"text": text, "lang": rng.choice(["en", "de", "und", None])} for text in texts
    ]


@pytest.fixture(scope="module")
def counts(spark, rows) -> PhraseCounts:
    conflicting_columns = dict.fromkeys(
        ("word", "block", "count", "places", "phrase", "head", "n", "a.b"), lit("x")
    )
    return count_phrases(
        make_documents(spark, rows).withColumns(conflicting_columns),
        min_count=3,
        max_words=5,
    )


def test_counts_match_brute_force(counts, rows):
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_counts(rows, 5).items()
        if n >= 3
    ]
    assert {length for _, _, length, _ in expected} == {1, 2, 3, 4, 5}
    assert_same_rows(counts.phrases, expected)


@pytest.mark.parametrize("covered_pct", [100, 60])
def test_scores_and_covered_phrases_match_brute_force(counts, rows, covered_pct):
    assert_same_rows(
        score_collocations(counts, covered_pct),
        reference_scores(reference_counts(rows, 5), 3, covered_pct),
    )


def test_ranking_breaks_ties_by_higher_count_then_byte_order(spark):
    scored = [
        ("en", "😀 a", 5, 9),
        ("en", "￿ a", 5, 9),
        ("en", "z z", 6, 9),
        ("en", "a a", 99, 8),
        ("de", "b b", 1, 1),
    ]
    top_phrases = top_collocations(
        spark.createDataFrame(
            scored, "lang string, phrase string, count long, score long"
        ),
        3,
    )
    expected = [("en", 1, "z z"), ("en", 2, "￿ a"), ("en", 3, "😀 a"), ("de", 1, "b b")]
    assert_same_rows(top_phrases.select("lang", "rank", "phrase"), expected)


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**14 + 7
    left_count = 3 * 10**12 + 1
    right_count = 7 * 10**12 + 3
    joint_count = 10**12 + 9
    phrases = [
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
        ("en", "a b", 2, joint_count),
    ]
    counts = PhraseCounts(
        spark.createDataFrame(
            phrases, "lang string, phrase string, length int, count long"
        ),
        spark.createDataFrame([("en", n)], "lang string, n long"),
    )
    assert collect_rows(score_collocations(counts), "score") == [
        (1000 * joint_count * n // (left_count * right_count),)
    ]


def test_hot_word_has_one_row_per_block_and_overlaps_are_counted_without_broadcast(
    spark,
):
    session, repeats = spark.newSession(), 1_500_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = make_documents(session, ["la " * repeats] * 3 + ["la", "la"])
    occurrences = word_occurrences(docs, Scratch(session))
    assert block_groups(occurrences).count() == occurrences.blocks.count() <= 5
    expected = [
        ("la", 3 * repeats + 2),
        ("la la", 3 * (repeats - 1)),
        ("la la la", 3 * (repeats - 2)),
    ]
    assert_same_rows(
        count_phrases(docs, max_words=3).phrases.select("phrase", "count"), expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", ". ."], ["one. word. each."] * 3])
def test_corpus_without_phrases_returns_no_rows(spark, texts):
    assert (
        collect_rows(
            top_collocations(
                score_collocations(
                    count_phrases(make_documents(spark, texts), min_count=2)
                ),
                5,
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, medium_folder):
    result = queries.phrase_collocations(spark, medium_folder)
    expected = connect(medium_folder).execute(statements.PHRASE_COLLOCATIONS_SQL)
    assert result.columns == [column[0] for column in expected.description]
    assert len(rows := expected.fetchall()) > 50
    assert_same_rows(result, rows)
