"""Tests for sort-based exact deduplication."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, lower

from lotwise.llm import exact_dedup
from lotwise.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support.compare import assert_same_rows, collect_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_groups(texts: list[str | None], select_keep_id) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return [
        (doc_id, select_keep_id(ids), len(ids), doc_id == select_keep_id(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_hot_key_is_split_across_ranges_but_forms_one_group(
    spark, monkeypatch, keep, best
):
    captured_dfs = []
    original_runs = exact_dedup._runs
    monkeypatch.setattr(
        exact_dedup,
        "_runs",
        lambda df, order: captured_dfs.append(df) or original_runs(df, order),
    )
    long_text = "x" * 2_000_000
    texts = [
        "hot" if n % 3 == 0 else f"the same long beginning, then {n % 400}"
        for n in range(1500)
    ]
    texts += [*EDGE_CASE_TEXTS, long_text + "a", long_text + "b", long_text + "a"]
    marked = mark_exact_duplicates(make_documents(spark, texts), keep=keep)
    assert_same_rows(marked.select(*RESULT_COLUMNS), expected_groups(texts, best))
    assert max(collect_rows(captured_dfs[0].groupBy("range").count(), "count")) < (100,)


def test_compares_full_text_when_all_hashes_collide(spark, monkeypatch):
    original_range_key = exact_dedup._range_key
    monkeypatch.setattr(
        exact_dedup,
        "_range_key",
        lambda content, doc_id: original_range_key(lit(b""), doc_id),
    )
    texts = [f"text {n % 7}" for n in range(300)]
    assert_same_rows(
        mark_exact_duplicates(make_documents(spark, texts)).select(*RESULT_COLUMNS),
        expected_groups(texts, min),
    )


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark, keep):
    rows = [(4, "a"), (4, "a"), (None, "a"), (4, "b"), (None, "c"), (None, "c")]
    marked = mark_exact_duplicates(
        make_documents(spark, ({"doc_id": i, "text": text} for i, text in rows)),
        keep=keep,
    )
    assert_same_rows(
        marked.select(*RESULT_COLUMNS),
        [
            *[(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False)],
            *[(4, 4, 1, True), (None, None, 2, True), (None, None, 2, False)],
        ],
    )


def test_deduplicates_on_normalized_text_and_returns_original(spark):
    docs = make_documents(spark, ["Some Text", "some text", "other"])
    assert_same_rows(
        drop_exact_duplicates(docs, lower), collect_rows(docs.filter("doc_id <> 1"))
    )
