"""Phrase occurrence tables, and the merge join that derives (n+1)-gram occurrences from n-gram occurrences.

An occurrence table has one (position, phrase) tuple per occurrence. The corpus is split into blocks of several
megabytes. Words in a block are numbered consecutively, skipping one position between segments. Positions (`place`) thus
sort by segment and offset, and two words are adjacent in a segment if and only if their positions differ by one.

Each block is stored as one row holding two compressed tables: `tuples`, sorted by position, and `groups`, which lists
each distinct phrase with its count in the block. Only groups are shuffled by phrase, so even the most frequent word
adds just one small row per block to the shuffle. `block` plus a group's `number` is unique across the table.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from lotwise.llm.columns import null_to_empty
from lotwise.llm.word_batches import get_offsets_and_bytes, iter_text_slices
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import LONG, schema_of

# Delimiters that end a word, and those that also end a segment (piece).
_WORD_DELIMITERS = b" \t"
_PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_IN_WORD, _WORD_END, _PIECE_END = range(3)
_BYTE_ROLES = bytes(
    (
        _PIECE_END
        if byte in _PIECE_DELIMITERS
        else _WORD_END if byte in _WORD_DELIMITERS else _IN_WORD
    )
    for byte in range(256)
)
_BLOCK_BYTES = 16 << 20
_BLOCK_SCHEMA = schema_of(
    block=LONG,
    tuples=BinaryType(),
    groups=BinaryType(),
    tuple_count=LONG,
    group_count=LONG,
)
# Readers load a whole row group into memory, and by default the writer only checks row group size every 100 rows.
_BLOCK_PARQUET_OPTIONS = {
    "parquet.block.size": _BLOCK_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class OccurrenceTable(NamedTuple):
    """Materialized occurrence `blocks`, with the phrase key's column names and types and the tuple and group counts."""

    blocks: DataFrame
    key: dict[str, str]
    tuple_count: int
    group_count: int


def _serialize_parquet(columns: dict, **write_options) -> bytes:
    pq.write_table(
        pa.table(columns),
        sink := pa.BufferOutputStream(),
        compression="zstd",
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_parquet(payload: pa.BinaryScalar) -> pq.ParquetFile:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer()))


def _block_row(
    block_id: int, positions: np.ndarray, **key: pa.DictionaryArray
) -> pa.RecordBatch:
    """Build a block row from sorted occurrence positions and the two phrase key columns."""
    first, second = (column.indices.to_numpy() for column in key.values())
    pairs, group_ids, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True, return_counts=True
    )
    phrases = {
        name: key[name].dictionary.take(indices)
        for name, indices in zip(key, divmod(pairs, 1 << 32))
    }
    encoding = {"place": "DELTA_BINARY_PACKED", "number": "BYTE_STREAM_SPLIT"}
    tuples = _serialize_parquet(
        {"place": positions, "number": np.int32(group_ids)},
        use_dictionary=False,
        column_encoding=encoding,
    )
    groups = _serialize_parquet(phrases | {"count": counts})
    return pa.record_batch(
        [[block_id], [tuples], [groups], [len(positions)], [len(counts)]],
        _BLOCK_SCHEMA.names,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased words in order, a mask of words that start a segment, and each text's word count."""
    offsets, data = get_offsets_and_bytes(texts.cast(pa.large_binary()))
    lowercased = data.tobytes().lower()
    roles = np.frombuffer(lowercased.translate(_BYTE_ROLES), np.uint8)
    in_word = roles == _IN_WORD
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]

    word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
    starts = np.flatnonzero(is_word_start)
    word_offsets = np.append(
        np.flatnonzero(is_word_start[in_word]), len(word_bytes)
    ).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)],
    )
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[
        np.searchsorted(starts, np.append(offsets, np.flatnonzero(roles == _PIECE_END)))
    ] = True
    return words, is_segment_start[:-1], np.diff(np.searchsorted(starts, offsets))


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 38
    for texts in (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["text"], _BLOCK_BYTES)
    ):
        words, is_segment_start, word_counts = zip(
            *(
                _tokenize(texts["text"][part])
                for part in iter_text_slices(texts["text"])
            )
        )
        positions = np.cumsum(
            np.concatenate(is_segment_start) + np.uint8(1), dtype=np.uint32
        )
        if len(positions):
            words = pa.concat_arrays(words).dictionary_encode()
            text_indices = np.repeat(
                np.arange(len(texts), dtype=np.int32), np.concatenate(word_counts)
            )
            yield _block_row(
                block_id,
                positions,
                lang=texts["lang"].dictionary_encode().take(text_indices),
                word=words,
            )
            block_id += len(positions)


def _write_blocks(
    blocks: DataFrame, key: dict[str, str], scratch: Scratch
) -> OccurrenceTable:
    path = scratch.path("relation")
    observation = Observation()
    observed = blocks.observe(
        observation,
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("tuple_count", "group_count")
        ),
    )
    observed.write.options(**_BLOCK_PARQUET_OPTIONS).parquet(path, compression="none")
    return OccurrenceTable(
        blocks.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(path),
        key,
        **observation.get,
    )


def word_occurrences(docs: DataFrame, scratch: Scratch) -> OccurrenceTable:
    """Write the unigram occurrence table, keyed by `lang` and `word`, to its own scratch directory."""
    texts = docs.select("lang", null_to_empty("text").cast("binary").alias("text"))
    return _write_blocks(
        texts.mapInArrow(_word_blocks, _BLOCK_SCHEMA),
        {"lang": "string", "word": "binary"},
        scratch,
    )


def _group_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, payload in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        offset = 0
        for groups in _deserialize_parquet(payload).iter_batches(use_threads=False):
            group_ids = pa.array(
                np.arange(offset, offset + len(groups), dtype=np.int32)
            )
            offset += len(groups)
            yield groups.append_column(
                "block", pa.repeat(block_id, len(groups))
            ).append_column("number", group_ids)


def block_groups(table: OccurrenceTable) -> DataFrame:
    """Return one row per block and phrase, with the table's key columns, `count`, `block` and `number`."""
    columns = table.key | {"count": "long", "block": "long", "number": "int"}
    return table.blocks.select("block", "groups").mapInArrow(
        _group_rows, ", ".join(map(" ".join, columns.items()))
    )


def _extend_phrases(stored: pa.Table, frequent: pa.Table) -> pa.Table:
    """Semi-join a block's tuples with its frequent groups, then self-join the result on adjacent positions.

    At most one phrase starts at each position, so a tuple can only match the next one in sort order.
    """
    positions, group_ids = (
        column.to_numpy()
        for column in _deserialize_parquet(stored["tuples"][0])
        .read(use_threads=False)
        .columns
    )
    frequent = frequent.sort_by("phrase_id")
    group_to_row = np.full(group_ids.max() + 1, -1, np.int32)
    group_to_row[frequent["number"].to_numpy()] = np.arange(len(frequent))
    rows = group_to_row[group_ids]
    positions, rows = positions[rows >= 0], rows[rows >= 0]

    head_idx = np.flatnonzero(positions[1:] == positions[:-1] + 1)
    if not len(head_idx):
        return to_arrow_schema(_BLOCK_SCHEMA).empty_table()
    phrase_ids = frequent["phrase_id"].combine_chunks()
    head, tail = (
        pa.DictionaryArray.from_arrays(rows[idx], phrase_ids)
        for idx in (head_idx, head_idx + 1)
    )
    return pa.Table.from_batches(
        [
            _block_row(
                stored["block"][0].as_py(), positions[head_idx], head=head, tail=tail
            )
        ]
    )


def extended_occurrences(
    table: OccurrenceTable, frequent: DataFrame, scratch: Scratch
) -> OccurrenceTable:
    """Write the (n+1)-gram occurrence table, given the `phrase_id` of each frequent (`block`, `number`) group.

    An (n+1)-gram occurs wherever two frequent n-grams start at adjacent positions, and is keyed by their ids: `head`
    (all but its last word) and `tail` (all but its first). Each task holds one block in memory at a time.
    """
    blocks = table.blocks.select("block", "tuples").groupBy("block")
    frequent_by_block = frequent.select("block", "number", "phrase_id").groupBy("block")
    return _write_blocks(
        blocks.cogroup(frequent_by_block).applyInArrow(_extend_phrases, _BLOCK_SCHEMA),
        {"head": "long", "tail": "long"},
        scratch,
    )
