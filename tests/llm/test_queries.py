"""Test the built-in queries end to end against SQL, brute-force references or held-out labels."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotwise.llm import corpus, queries, statements
from lotwise.runtime.scratch import Scratch
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support.compare import assert_same_rows, connect, collect_rows


@pytest.fixture(scope="module")
def folder(spark, small_folder, tmp_path_factory) -> str:
    """Write the small corpus plus the edge-case texts, which have a null language and source."""
    folder = tmp_path_factory.mktemp("corpus")
    rows = pq.read_table(f"{small_folder}/documents.parquet").to_pylist()
    rows += [{"text": text, "lang": None, "source": None} for text in EDGE_CASE_TEXTS]
    pq.write_table(make_documents(spark, rows).toArrow(), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture
def natively(spark, folder, monkeypatch, capsys):
    """Return a query runner that checks the final and intermediate plans for Python execution and cross joins."""

    def run_query(query):
        original_keep = Scratch.keep
        monkeypatch.setattr(
            Scratch,
            "keep",
            lambda scratch, df: df.explain() or original_keep(scratch, df),
        )
        result_df = query(spark, folder)
        result_df.explain()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
            capsys.readouterr().out,
        )
        return result_df

    return run_query


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.repeated_lines, statements.REPEATED_LINES_SQL, id="repeated_lines"
        ),
        pytest.param(
            queries.exact_duplicates,
            statements.EXACT_DUPLICATES_SQL,
            id="exact_duplicates",
        ),
    ],
)
def test_query_matches_reference_sql(natively, folder, query, statement):
    result_df = natively(query)
    expected = connect(folder).execute(statement)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def test_near_duplicates(spark, folder, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.components(set(fingerprints.values()), radius=4)
    min_doc_ids = {
        components[fp]: doc_id
        for doc_id, fp in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[components[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, folder), expected)


def test_quality_outliers(natively, small_folder, texts):
    rows = collect_rows(natively(queries.quality_outliers))
    assert {row[0]: row[1:6] for row in rows} == {
        n: brute_force.statistics(text) for n, text in texts.items()
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{small_folder}/labels.parquet").to_pylist()
    }
    outcomes = {
        (is_kept, labels[doc_id])
        for doc_id, *_, failed, is_kept, _ in rows
        if doc_id in labels and not failed
    }
    assert outcomes == {(True, 1), (False, 0)}


def test_document_tokens(spark, folder, texts):
    model = SentencePieceProcessor(
        model_file=corpus.tokenizer_path(corpus.COUNTING_TOKENIZER)
    )
    counts = [
        (doc_id, len(text.encode()), len(model.encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.document_tokens(spark, folder),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_shard_assignment(natively, texts):
    sharded_df = natively(queries.shard_assignment)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32", "law"), expected)
    shard_pairs = set(collect_rows(sharded_df, "shard", "grown_shard"))
    assert {shard for shard, _ in shard_pairs} == set(range(24))
    assert {new_shard for shard, new_shard in shard_pairs if new_shard != shard} == {24}


def test_source_mix(natively, texts):
    mix_df = natively(queries.source_mix)
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    assert dict(collect_rows(mix_df, "doc_id", "size")) == word_counts
    sources = collect_rows(
        mix_df.groupBy("source", "source_size", "target").sum("taken")
    )
    assert sum(target for _, _, target, _ in sources) == pytest.approx(
        sum(word_counts.values())
    )
    assert all(
        abs(sampled - target) <= 0.5 and target <= 3 * size
        for _, size, target, sampled in sources
    )


def test_personal_data(natively, texts):
    for doc_id, *counts, digest, actual_spans, _ in collect_rows(
        natively(queries.personal_data)
    ):
        spans = brute_force.find_high_confidence_spans(texts[doc_id])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in actual_spans.split(",")
            if span and not span.startswith("secret")
        ] == expected_spans


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(corpus.tokenizer_path(corpus.TRAINING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    packed_df = queries.packed_sequences(spark, folder)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = collect_rows(packed_df.groupBy("sequence_id").sum("length"))
    assert max(total for _, total in sequences) == 1024
    assert len(sequences) <= brute_force.best_fit_decreasing(
        [row[3] for row in expected], 1024
    )


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, medium_folder, tmp_path
):
    scored_df = queries.quality_scores(spark, medium_folder)
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, held_out in collect_rows(scored_df, "doc_id", "held_out")
    )
    labels_df = spark.read.parquet(f"{medium_folder}/labels.parquet").join(
        scored_df, "doc_id"
    )
    assert collect_rows(
        labels_df.filter("held_out"), "avg(int(predicted = quality))"
    ) >= [(0.97,)]

    (tmp_path / "documents.parquet").symlink_to(f"{medium_folder}/documents.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)), collect_rows(scored_df)
    )
