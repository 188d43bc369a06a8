"""Test token counts and token IDs against the reference tokenizer libraries."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotwise.llm import corpus, token_pieces, word_batches
from lotwise.llm.pair_merging import MergeRules, count_symbols
from lotwise.llm.token_counts import load_vocabulary, with_token_counts
from lotwise.llm.token_pieces import tokenize_and_chunk
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import collect_rows

FRAGMENTS = [*"  ab'\n\r\t.=0é中😀▁\u00a0\u0085\u2003\u3000\u1680\u180e\x1f\x7f"]
FRAGMENTS += ["'s", "the", "ing", "<|endoftext|>", "<s>"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    repeats = [
        unit * length
        for unit in (" ", "a", "=", "\n", "ab", "\r")
        for length in (*range(1, 40), 255, 257, 5000)
    ]
    long_words = [
        "".join(rng.choices("etaoinshr", k=length)) for length in (250, 300, 100_000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *repeats,
        *long_words,
        generate_text(1, 30_000),
    ]


@pytest.fixture(params=["default", "tiny"])
def working_memory(request, monkeypatch):
    if request.param == "tiny":
        monkeypatch.setattr(word_batches, "_SLICE_BYTES", 2000)
        monkeypatch.setattr(token_pieces, "_MEMORY_BYTES", 50_000)


def test_counts_match_sentencepiece(spark, texts, working_memory):
    path = corpus.tokenizer_path(corpus.COUNTING_TOKENIZER)
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    ]
    counts_df = with_token_counts(make_documents(spark, texts), path)
    assert sorted(collect_rows(counts_df, "doc_id", "n_tokens")) == list(
        enumerate(expected)
    )


def test_counts_match_byte_level_tokenizer(spark, texts):
    path = corpus.tokenizer_path(corpus.TRAINING_TOKENIZER)
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    counts_df = with_token_counts(make_documents(spark, texts), path)
    assert sorted(collect_rows(counts_df, "doc_id", "n_tokens")) == list(
        enumerate(len(enc.ids) for enc in encodings)
    )


def test_counts_batch_with_no_mergeable_pairs():
    vocabulary = load_vocabulary(corpus.tokenizer_path(corpus.TRAINING_TOKENIZER))
    assert vocabulary.count(pa.array([None, ""])).tolist() == [0, 0]
    assert vocabulary.count(pa.array(["<|endoftext|>" * 2])).tolist() == [2]


def test_pair_without_merge_rule_is_not_merged_even_if_in_vocabulary():
    rules = MergeRules(
        {"a", "b", "c", "ab", "bc", "abc"},
        {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2},
    )
    assert count_symbols(rules.symbols("abc"), np.array([3]), rules).tolist() == [2]


def test_rejects_model_with_bpe_dropout(tmp_path):
    config = json.loads(
        Path(corpus.tokenizer_path(corpus.TRAINING_TOKENIZER)).read_text()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain BPE"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_new_higher_priority_pair_merges_before_remaining_pairs():
    rules = MergeRules.from_scores({"a": 0, "b": 0, "aba": -1, "ab": -2, "bc": -3})
    words = ["ababc", "ab", "é", "ba"]
    assert count_symbols(
        rules.symbols("".join(words)), np.array([5, 2, 1, 2]), rules
    ).tolist() == [2, 1, 2, 2]


def test_concatenated_chunks_match_tokenizer_ids(spark, texts, working_memory):
    path = corpus.tokenizer_path(corpus.TRAINING_TOKENIZER)
    capacity = 16
    chunks_df = tokenize_and_chunk(
        make_documents(spark, texts), path, capacity, end_id=2
    )
    ids_by_doc = [[] for _ in texts]
    for doc_id, chunk_index, start, length, ids in sorted(collect_rows(chunks_df)):
        assert (
            start == len(ids_by_doc[doc_id])
            and len(ids) == 4 * length
            and chunk_index == -(-start // capacity)
        )
        assert length == capacity or chunk_index == 0 and 0 < length < capacity
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert ids_by_doc == [[*enc.ids, 2] for enc in encodings]


def test_handles_all_null_batch(spark):
    docs = make_documents(spark, [None, None])
    assert (
        collect_rows(corpus.training_pieces(docs), "length", "ids")
        == [(1, b"\2\0\0\0")] * 2
    )
    assert (
        collect_rows(
            with_token_counts(docs, corpus.tokenizer_path(corpus.COUNTING_TOKENIZER)),
            "n_tokens",
        )
        == [(0,)] * 2
    )


def test_rejects_tokenizer_with_unsupported_normalizer(spark, tmp_path):
    config = json.loads(
        Path(corpus.tokenizer_path(corpus.TRAINING_TOKENIZER)).read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(
            make_documents(spark, []), str(tmp_path / "other.json"), 8, 2
        )
