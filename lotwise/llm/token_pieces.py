"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, compress, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lotwise.llm.word_batches import (
    ends_with_non_whitespace,
    get_offsets_and_bytes,
    split_words,
    iter_text_slices,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEPARATORS = b" \n"
_WORDS_PER_CALL = 256
_MEMORY_BYTES = 160 << 20
_BYTES_PER_ENTRY = 150


class _CachedWordEncoder:
    """Tokenizer wrapper that returns identical token ids but caches them per word, up to a memory limit.

    A byte-level tokenizer always splits at whitespace after a non-whitespace character, and at punctuation after a
    letter except inside an added token. The ids of a text are therefore the concatenated ids of its words.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._widths = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        self._widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._marks = punctuation.encode()
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._widths[token_id] = len(token.content.encode())
            self._marks = self._marks.translate(None, delete=token.content.encode())
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(encoding.ids, _TOKEN_ID_DTYPE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _learn(self, words: list[str]) -> None:
        """Encode the words and cache their token ids.

        For speed, words that are safe to concatenate are encoded together and their ids split by word length.
        """
        offsets, data = get_offsets_and_bytes(pa.array(words, pa.large_string()))
        is_joinable = np.isin(
            data[offsets[:-1]], list(_SEPARATORS)
        ) & ends_with_non_whitespace(data, offsets[1:])
        standalone_words = list(compress(words, ~is_joinable))
        self._known.update(
            zip(standalone_words, map(np.ndarray.tobytes, self._ids(standalone_words)))
        )
        if joinable_words := list(compress(words, is_joinable)):
            ids = np.concatenate(
                [
                    self._ids(["".join(batch)])[0]
                    for batch in batched(joinable_words, _WORDS_PER_CALL)
                ]
            )
            ends = np.searchsorted(
                np.cumsum(self._widths[ids]),
                np.cumsum(np.diff(offsets)[is_joinable]),
                side="right",
            )
            packed = ids.tobytes()
            bounds = pairwise([0, *(ends * _TOKEN_ID_DTYPE.itemsize).tolist()])
            self._known.update(
                zip(joinable_words, (packed[start:end] for start, end in bounds))
            )
        self._known_bytes += (
            len(words) * _BYTES_PER_ENTRY + len(data) * _TOKEN_ID_DTYPE.itemsize
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        words = split_words(texts, _SEPARATORS, self._marks)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct_words if word not in self._known])
        encoded = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.large_binary()
        )
        offsets, data = get_offsets_and_bytes(encoded.take(words.sequence))
        return (
            data.view(_TOKEN_ID_DTYPE),
            offsets[words.bounds[1:]] // _TOKEN_ID_DTYPE.itemsize,
        )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Build one row per chunk from concatenated token ids. Each document's first chunk holds the remainder."""
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    length = np.minimum(end, capacity)
    offsets = np.cumulative_sum(length * _TOKEN_ID_DTYPE.itemsize, include_initial=True)
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_index),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": chunk_index.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    return pa.record_batch(columns | {"ids": packed.cast(pa.binary())})


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _CachedWordEncoder(definition)
        for row_slice in iter_text_slices(batch["text"]):
            ids, ends = encoder.encode(batch["text"][row_slice])
            yield _build_chunk_batch(
                batch["doc_id"][row_slice],
                np.insert(ids, ends, end_id),
                np.diff(ends, prepend=0) + 1,
                capacity,
            )


def read_byte_level_tokenizer_config(path: str) -> dict:
    """Read a `tokenizers` config file and disable truncation and padding. Tokens must not cross word boundaries."""
    config = json.loads(Path(path).read_text("utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_word_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(_SEPARATORS)
        for token in config["added_tokens"]
    )
    if config["normalizer"] or not is_plain_byte_level or crosses_word_boundary:
        raise ValueError(
            f"{path} is not a byte-level tokenizer whose tokens all stay within a word"
        )
    return config | {"truncation": None, "padding": None}


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start`, `length`, and `ids` packed as little-endian uint32.
    Only a document's first chunk can be shorter than `capacity`. A null or empty text yields one single-token chunk,
    and duplicate rows yield duplicate chunks. `tokenizer_path` is a byte-level tokenizer file from the `tokenizers`
    library and is needed only on the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    fields = StructType.fromDDL("piece int, start long, length long, ids binary").fields
    config_json = json.dumps(read_byte_level_tokenizer_config(tokenizer_path))
    tokenize_partition = partial(
        _tokenize_batches, definition=config_json, capacity=capacity, end_id=end_id
    )
    return docs.select("doc_id", "text").mapInArrow(
        tokenize_partition, StructType([docs.schema["doc_id"], *fields])
    )
