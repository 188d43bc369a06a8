"""Tests that multi-pass operators return the same results when shuffle files are lost between and during passes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm.collocations import count_phrases
from lotwise.llm.whitening import fit_whitening
from tests.llm.corpora import make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import lose_shuffle_files_until_done


def run_with_executor_loss[Result](spark, action: Callable[[], Result]) -> Result:
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        assert lose_shuffle_files_until_done(spark, future) > 0
    return future.result()


def test_phrases_are_counted_once_despite_shuffle_file_loss(spark):
    docs = make_documents(spark, (generate_text(seed % 25, 300) for seed in range(60)))
    expected = count_phrases(docs, 3, 3)
    actual = run_with_executor_loss(spark, lambda: count_phrases(docs, 3, 3))
    assert set(collect_rows(expected.phrases, "length")) == {(1,), (2,), (3,)}
    assert_same_rows(actual.phrases, collect_rows(expected.phrases))
    assert collect_rows(actual.totals) == [("en", 60 * 300)]


def test_whitening_counts_each_vector_once_despite_shuffle_file_loss(spark):
    # Synthetic vectors, each appearing twice in the input.
    vectors = np.random.default_rng(1).standard_normal((500, 4)) * [4, 3, 2, 1]
    embeddings = spark.createDataFrame(pa.table({"embedding": vectors.tolist() * 2}))
    model = run_with_executor_loss(
        spark, lambda: fit_whitening(embeddings, components=2)
    )
    assert model.count == 500 and model.total == pytest.approx(vectors.sum(axis=0))
    assert model.deviations**2 == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-3:-1]
    )
