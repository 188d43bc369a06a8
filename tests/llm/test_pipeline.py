"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotwise.llm import corpus
from lotwise.runtime.scratch import Scratch
from tests.llm import brute_force
from tests.llm.corpora import make_documents
from tests.support.compare import assert_same_rows
from tests.support.failures import lose_shuffle_files_until_done

VERY_LONG = 1000


@pytest.fixture(scope="module")
def folder(spark, small_folder, tmp_path_factory) -> str:
    """Write the small corpus plus a null text and a very long text of the high-quality documents' words, reversed."""
    folder = tmp_path_factory.mktemp("corpus")
    (folder / "labels.parquet").symlink_to(f"{small_folder}/labels.parquet")
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
        if row["quality"]
    }
    rows = pq.read_table(f"{small_folder}/documents.parquet").to_pylist()
    long_text = " ".join(
        word
        for row in rows
        if row["doc_id"] in high_quality_ids
        for word in reversed(row["text"].split(" "))
    )
    rows += [
        {"doc_id": VERY_LONG, "text": long_text, "source": None},
        {"doc_id": VERY_LONG + 1, "text": None},
    ]
    pq.write_table(make_documents(spark, rows).toArrow(), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def steps(spark, folder) -> dict[str, tuple[list[dict], list[dict]]]:
    """Return the input and output rows of each stage, keyed by stage name."""
    docs = corpus.read_documents(spark, folder)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = Scratch(spark).keep(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]
        rows_by_stage[name], docs = (
            docs.toArrow().to_pylist(),
            result.toArrow().to_pylist(),
        ), result
    return rows_by_stage


def test_classifier_drops_low_quality_and_keeps_high_quality_documents(steps, folder):
    kept_ids = {row["doc_id"] for row in steps["quality_classifier"][1]}
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in kept_ids) for row in labels
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 1 < confusion_matrix[0, False]
    )
    assert VERY_LONG in kept_ids and VERY_LONG + 1 not in kept_ids


def test_line_dedup_leaves_each_long_line_in_at_most_two_documents(steps):
    def max_document_frequency(rows: list[dict]) -> int:
        keys_per_doc = (
            {line.strip().encode().lower().decode() for line in row["text"].split("\n")}
            for row in rows
        )
        return max(
            Counter(
                key for keys in keys_per_doc for key in keys if len(key) >= 20
            ).values()
        )

    before, after = steps["line_dedup"]
    assert len(after) == len(before) and max_document_frequency(
        after
    ) < 3 <= max_document_frequency(before)
    assert all(row["n_chars"] == len(row["text"]) for row in after)


def test_near_dedup_keeps_smallest_doc_id_per_group(steps):
    before, after = steps["simhash_near_dedup"]
    fingerprints = {
        row["doc_id"]: brute_force.fingerprint(row["text"]) for row in before
    }
    components = brute_force.components(set(fingerprints.values()), radius=4)
    min_id_by_component = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    assert sorted(row["doc_id"] for row in after) == sorted(
        min_id_by_component.values()
    ) and len(after) < len(before)


def test_mixing_resamples_documents_and_preserves_word_count(steps):
    before, after = steps["source_mixing"]
    copy_counts = Counter(row["doc_id"] for row in after)
    assert max(copy_counts.values()) == 3 and len(copy_counts) < len(before)
    words_before, words_after = (
        sum(len(brute_force.words(row["text"])) for row in rows)
        for rows in (before, after)
    )
    assert words_after == pytest.approx(
        words_before, abs=len({row["source"] for row in before}) / 2
    )


def test_packing_preserves_all_tokens_including_repeated_documents(steps):
    mixed, packed = steps["best_fit_packing"]
    tokenizer = Tokenizer.from_file(corpus.tokenizer_path(corpus.TRAINING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [row["text"] for row in mixed], add_special_tokens=False
    )
    expected = Counter(
        (row["doc_id"], token)
        for row, encoding in zip(mixed, encodings)
        for token in [*encoding.ids, 2]
    )
    assert (
        Counter(
            (row["doc_id"], token)
            for row in packed
            for token in np.frombuffer(row["ids"], "<u4")
        )
        == expected
    )
    assert len({(row["sequence_id"], row["offset"]) for row in packed}) == len(packed)


def test_pipeline_returns_same_sequences_despite_shuffle_file_loss(
    spark, folder, steps
):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(corpus_pipeline.run, spark, folder)
        assert lose_shuffle_files_until_done(spark, future) > 0
    assert_same_rows(
        future.result(), [tuple(row.values()) for row in steps["best_fit_packing"][1]]
    )
