"""Tests that all operators and pipeline stages handle empty input, edge-case rows and conflicting column names."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

import corpus_pipeline
from lotwise.llm import (
    corpus,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
)
from tests.llm.corpora import make_documents, edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows

# Names the operators use for intermediate or output columns, plus names that need escaping.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "positions",
        "hash",
        "content",
        "key",
        "range",
        "run",
        "head",
        "draw",
        "before",
        "leaf",
    ),
    *(
        "size",
        "weight",
        "target",
        "epochs",
        "epoch",
        "fingerprint",
        "first",
        "repeat",
        "features",
        "positive",
        "score",
    ),
    *(
        "point",
        "cohort",
        "kept",
        "keep_id",
        "n_lines",
        "n_words",
        "n_tokens",
        "shard",
        "slot",
        "spans",
        "kind",
    ),
    *(
        "value",
        "length",
        "piece",
        "ids",
        "offset",
        "count",
        "scan",
        "notices",
        "a.b",
        "odd `name`",
    ),
)

ROW_PRESERVING_OPERATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "near_duplicate_groups": simhash.near_duplicate_groups,
    "drop_repeated_lines": line_dedup.drop_repeated_lines,
    "judge_quality": quality_rules.judge_quality,
    "with_token_counts": lambda docs: token_counts.with_token_counts(
        docs, corpus.tokenizer_path(corpus.COUNTING_TOKENIZER)
    ),
    "assign_shards": lambda docs: sharding.assign_shards(
        docs, sharding.regular_tree(2, 2, 2)
    ),
    "allot_words": lambda docs: mixing.allot_words(
        docs, corpus.default_mix_config(docs)
    ),
    "mark_exact_duplicates": exact_dedup.mark_exact_duplicates,
    "scan_licenses": licenses.scan_licenses,
    "find_personal_data": pii.find_personal_data,
    "redact_personal_data": pii.redact_personal_data,
    "score_quality": lambda docs: quality_classifier.score_quality(
        docs, docs.filter("doc_id >= 100")
    ),
}
OPERATORS = ROW_PRESERVING_OPERATORS | {
    "drop_outliers": quality_rules.drop_outliers,
    "drop_exact_duplicates": exact_dedup.drop_exact_duplicates,
    "assemble_sequences": lambda docs: packing.assemble_sequences(
        packing.pack_pieces(corpus.training_pieces(docs), corpus.SEQUENCE_TOKENS)
    ),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(spark, small_folder, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected operators on each input concurrently, since a single small job leaves most cores idle."""
    edge_case_docs = make_documents(spark, edge_case_rows())
    conflicting_docs = edge_case_docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    inputs = {
        "empty": make_documents(spark, []),
        "odd": edge_case_docs,
        "clashing": conflicting_docs,
    }

    def run_operator(name: str, docs: DataFrame) -> DataFrame:
        result = (
            STAGES[name](spark, docs, small_folder)
            if name in STAGES
            else OPERATORS[name](docs)
        )
        return spark.createDataFrame(result.toArrow())

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {
        (name, kind): pool.submit(run_operator, name, docs)
        for name in names
        for kind, docs in inputs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_empty_result_with_same_schema(results, name):
    empty_result = results[name, "empty"].result()
    assert (
        empty_result.isEmpty()
        and empty_result.dtypes == results[name, "odd"].result().dtypes
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_preserves_null_and_duplicate_rows(results, name):
    assert_same_rows(
        results[name, "odd"].result().select("doc_id"),
        [(row["doc_id"],) for row in edge_case_rows()],
    )


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_extra_columns_are_unmodified_and_do_not_affect_results(results, name):
    baseline = results[name, "odd"].result()
    with_extra_columns = results[name, "clashing"].result()
    assert_same_rows(
        with_extra_columns.select(*baseline.columns), collect_rows(baseline)
    )
    assert {
        value
        for row in collect_rows(with_extra_columns.drop(*baseline.columns))
        for value in row
    } <= {"x"}
    assert len(set(with_extra_columns.columns)) == len(with_extra_columns.columns)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("line_dedup", {200: 3, None: 2}),
        ("simhash_near_dedup", {200: 2, None: 1}),
        ("best_fit_packing", {200: 3, None: 2}),
    ],
)
def test_stage_keeps_expected_row_counts_for_duplicate_and_null_ids(
    results, name, expected
):
    duplicate_or_null_id_rows = (
        results[name, "odd"].result().filter("doc_id IS NULL OR doc_id = 200")
    )
    assert (
        dict(collect_rows(duplicate_or_null_id_rows.groupBy("doc_id").count()))
        == expected
    )
