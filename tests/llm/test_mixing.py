"""Tests for mixing sources to their target word counts and for the underlying prefix sums."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotwise.llm.mixing import MixConfig, allot_words, cycled_weights, mix_sources
from lotwise.llm.prefix_sums import prefix_sums
from tests.llm import brute_force
from tests.llm.corpora import make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 100, 300, 2,000, 1,600 and 0 words, whose cycled weights are 5, 2, 1, 2 and 5."""
    lengths_by_source = {
        "Z": [100],
        "a": [100, 200],
        "é": [37, 63] * 20,
        None: [150, 250] * 4 + [0],
        "😀": [0],
    }
    rows = [
        (source, length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    records = (
        {"source": source, "text": generate_text(seed, length) or None}
        for seed, (source, length) in enumerate(rows)
    )
    return make_documents(spark, records)


@pytest.fixture(scope="module")
def recipe(docs):
    return MixConfig(cycled_weights(docs, (5, 2, 1)))


@pytest.fixture(scope="module")
def allotted(docs, recipe):
    return allot_words(docs, recipe)


def test_prefix_sums_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS kind", "xxhash64(id) AS draw", "id % 5 AS n"
    )
    expected = df.withColumn(
        "before", F.sum("n").over(Window.partitionBy("kind").orderBy("draw")) - col("n")
    )
    assert_same_rows(prefix_sums(df, "kind", "draw", col("n")), collect_rows(expected))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(allotted):
    source_totals = allotted.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    assert_same_rows(
        source_totals,
        [
            ("Z", 100, 300.0, 300),
            ("a", 300, 900.0, 900),
            ("é", 2000, 2800 / 3, 933),
            ("😀", 0, 0.0, 0),
            (None, 1600, 5600 / 3, 1867),
        ],
    )
    assert allotted.filter("taken > 3 * size").isEmpty()
    assert max(
        collect_rows(
            allotted.filter("size > 0 AND taken % size > 0").groupBy("source").count(),
            "count",
        )
    ) == (1,)


def test_document_allocations_match_sequential_reference(docs, recipe, allotted):
    shuffled_rows = sorted(
        collect_rows(
            docs.select(recipe.draw("doc_id", "text"), "doc_id", "source", "text")
        )
    )
    expected = {doc_id: 0 for _, doc_id, _, _ in shuffled_rows}
    for source, target in set(collect_rows(allotted, "source", "target")):
        doc_cycle = cycle(
            [
                (doc_id, len(brute_force.words(text)))
                for _, doc_id, doc_source, text in shuffled_rows
                if doc_source == source
            ]
        )
        remaining = round(target)
        while remaining:
            doc_id, size = next(doc_cycle)
            expected[doc_id] += min(size, remaining)
            remaining -= min(size, remaining)
    assert dict(collect_rows(allotted, "doc_id", "taken")) == expected


def test_mix_contains_exactly_the_allocated_words(docs, recipe, allotted):
    original_texts = dict(collect_rows(docs, "doc_id", "text"))
    word_counts = Counter()
    mixed = collect_rows(mix_sources(docs, recipe), "doc_id", "epoch", "text")
    for doc_id, _, text in mixed:
        assert text and original_texts[doc_id].startswith(text)
        word_counts[doc_id] += len(brute_force.words(text))
    assert word_counts == dict(
        collect_rows(allotted.filter("taken > 0"), "doc_id", "taken")
    )
    assert len({row[:2] for row in mixed}) == len(mixed)


def test_sampling_depends_on_seed_but_not_partitioning(docs, recipe, allotted):
    assert_same_rows(allot_words(docs.repartition(5), recipe), collect_rows(allotted))
    reseeded = allot_words(docs, MixConfig(recipe.weights, seed=1))
    assert set(collect_rows(reseeded, "doc_id", "taken")) != set(
        collect_rows(allotted, "doc_id", "taken")
    )


def test_duplicate_rows_are_truncated_equally_and_unweighted_source_is_excluded(spark):
    long_text = "word " * 200_000
    docs = make_documents(
        spark,
        [{"doc_id": 1, "text": long_text}] * 2
        + [{"text": long_text, "source": "other"}],
    )
    config = MixConfig(spark.sql("SELECT 'web' AS source, 1 AS weight"), share=0.5)
    assert_same_rows(
        allot_words(docs, config).select("doc_id", "taken"),
        [(1, 150_000), (1, 150_000), (2, 0)],
    )
    assert (
        collect_rows(mix_sources(docs, config), "text")
        == [(long_text[: 5 * 150_000 - 1],)] * 2
    )
