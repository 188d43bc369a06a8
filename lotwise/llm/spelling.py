"""Detect unusual spelling by comparing a text's character bigrams with those of a trusted reference corpus."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# Character classes: one per letter, and one each for whitespace, digits, sentence punctuation and non-ASCII bytes.
_CLASSES = (
    *(f"{letter}{letter.upper()}".encode() for letter in string.ascii_lowercase),
    *(members.encode() for members in (string.whitespace, string.digits, ".,;:")),
    bytes(range(0x80, 0x100)),
)
_CLASS_OF_BYTE = bytes(
    next((n for n, members in enumerate(_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)
_WIDTH = len(_CLASSES) + 1
_CHUNK_BYTES = 1 << 20
# A bigram is unknown unless its relative frequency in the reference corpus exceeds this threshold.
_MIN_BIGRAM_FREQUENCY = 2e-5


def pair_counts(text: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """Count the character bigrams in the full text and compress the counts to a few hundred bytes."""
    classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
    counts = np.zeros(_WIDTH**2, np.int64)
    for start in range(0, len(classes), _CHUNK_BYTES):
        chunk = classes[start : start + _CHUNK_BYTES + 1]
        counts += np.bincount(
            chunk[:-1] * np.intp(_WIDTH) + chunk[1:], minlength=len(counts)
        )
    return compressor.compress(
        counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_counts(compressed_counts: pa.Array) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for blob in compressed_counts.to_pylist():
        yield np.frombuffer(decompress(blob), np.uint8).reshape(4, -1).T.ravel().view(
            "<u4"
        )


def _partition_bigram_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = sum(
        (counts for batch in batches for counts in _decompress_counts(batch[0])),
        np.zeros(_WIDTH**2, np.int64),
    )
    yield pa.record_batch({"pair": np.arange(len(total)), "count": total})


def familiar_pairs(reference_counts_df: DataFrame) -> tuple[int, ...]:
    """Return the ids of the frequent bigrams in a column of `pair_counts` values."""
    partition_counts_df = reference_counts_df.mapInArrow(
        _partition_bigram_counts, "pair long, count long"
    )
    totals = dict(partition_counts_df.groupBy("pair").sum("count").collect())
    threshold = _MIN_BIGRAM_FREQUENCY * sum(totals.values())
    return tuple(
        sorted(bigram for bigram, count in totals.items() if count > threshold)
    )


def unknown_bigram_ratios(
    counts: pa.Array, known_bigrams: tuple[int, ...]
) -> list[float]:
    """Return the fraction of unknown bigrams in each text, given its `pair_counts`, or 0 if it has no bigrams."""
    is_unknown = ~np.isin(np.arange(_WIDTH**2), known_bigrams)
    return [
        text_counts @ is_unknown / max(1, text_counts.sum())
        for text_counts in _decompress_counts(counts)
    ]
