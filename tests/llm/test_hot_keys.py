"""Tests for skew joins when a third of all documents share a line or fingerprint and broadcast joins are disabled."""

import pytest

from lotwise.llm import line_dedup, simhash
from lotwise.runtime.scratch import Scratch
from tests.support.plans import LARGE_DATA_SETTINGS, RecordingScratch, settings


@pytest.fixture(scope="module")
def docs(spark):
    """Return synthetic documents, a third of which have the same text."""
    text_expr = "if(id % 3 = 0, 'one line that many documents hold', sha1(string(id DIV 6))) AS text"
    return Scratch(spark).keep(
        spark.range(12_000, numPartitions=6).selectExpr("id AS doc_id", text_expr)
    )


def assert_skew_join(plan: str) -> None:
    assert "Join(skew=true)" in plan.partition("== Initial Plan ==")[0], plan


def test_hot_line_uses_skew_join(spark, docs, plan_of, monkeypatch):
    scratch = RecordingScratch(spark)
    monkeypatch.setattr(RecordingScratch, "__exit__", lambda *_: None)
    monkeypatch.setattr(line_dedup, "Scratch", lambda _: scratch)
    with settings(spark, LARGE_DATA_SETTINGS):
        line_dedup.drop_repeated_lines(docs)
        scratch.plans[-1].collect()
    assert_skew_join(plan_of(scratch.plans[-1]))


def test_hot_fingerprint_uses_skew_join(spark, docs, plan_of):
    with settings(spark, LARGE_DATA_SETTINGS):
        groups = simhash.near_duplicate_groups(docs)
        groups.collect()
    assert_skew_join(plan_of(groups))
