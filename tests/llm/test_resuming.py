"""Test pipeline checkpointing and resumption using lightweight stub stages."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, upper, when

import corpus_pipeline
from lotwise.llm.resuming import write_once
from tests.llm.corpora import make_documents
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def folder(spark, tmp_path) -> str:
    pq.write_table(
        make_documents(spark, ["a", "b", "c", "d"]).toArrow(),
        tmp_path / "documents.parquet",
    )
    return str(tmp_path)


def is_stored(files: list[str]) -> bool:
    return all(Path(urlparse(file).path).exists() for file in files)


def test_run_deletes_intermediate_results_when_no_longer_needed(
    spark, folder, monkeypatch
):
    input_files, exists_by_stage = [], []

    def stage(spark, docs: DataFrame, folder: str) -> DataFrame:
        input_files.append(docs.inputFiles())
        exists_by_stage.append(list(map(is_stored, input_files)))
        return docs.filter(col("doc_id") >= len(input_files))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stage) for name in "abc"])
    assert collect_rows(corpus_pipeline.run(spark, folder), "text") == [("d",)]
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert list(map(is_stored, input_files)) == [True, False, False]


def test_build_resumes_from_stage_that_failed_during_write(spark, folder, monkeypatch):
    calls = Counter()

    def first_stage(spark, docs: DataFrame, folder: str) -> DataFrame:
        calls["first"] += 1
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs: DataFrame, folder: str) -> DataFrame:
        calls["second"] += 1
        succeeds = (col("doc_id") < 3) | lit(calls["second"] > 1)
        return docs.withColumn(
            "text",
            when(succeeds, upper("text")).otherwise(raise_error("planted failure")),
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="planted failure"):
        corpus_pipeline.build(spark, folder, f"{folder}/built")
    for _ in range(2):
        outputs = corpus_pipeline.build(spark, folder, f"{folder}/built")
        assert_same_rows(outputs["second"].select("text"), [("B",), ("C",), ("D",)])
    assert calls == {"first": 1, "second": 2}


def test_write_once_persists_empty_result_and_rejects_origin_mismatch(spark, tmp_path):
    empty_df = make_documents(spark, [])
    assert (
        write_once(spark, str(tmp_path), "here", lambda: empty_df).dtypes
        == empty_df.dtypes
    )
    with pytest.raises(ValueError, match="made from here"):
        write_once(spark, str(tmp_path), "there", lambda: empty_df)


def test_cli_prints_row_count_per_stage(spark, folder, monkeypatch, capsys):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("later", lambda spark, docs, folder: docs.filter("doc_id > 0"))],
    )
    corpus_pipeline.main([folder, f"{folder}/built"])
    assert capsys.readouterr().out == "later: 3 rows\n"


def test_documents_under_ten_percent_of_original_length_count_as_truncated(spark):
    original_df = make_documents(spark, ["x" * 100] * 3)
    trimmed_df = make_documents(spark, ["x" * 10, "x" * 9, ""])
    assert corpus_pipeline.count_truncated_documents(original_df, trimmed_df) == 2
