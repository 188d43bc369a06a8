"""Split an Arrow array of texts into dictionary-encoded words, so that each distinct word is tokenized only once."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the value offsets and a zero-copy view of the bytes of a `large_string` or `large_binary` array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def iter_text_slices(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Yield consecutive slices of about `size` bytes (a few megabytes by default) to bound a task's memory usage."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(byte_lengths) // (size or _SLICE_BYTES))) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < end
    )


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def ends_with_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the UTF-8 character before each offset in `ends` is guaranteed not to be whitespace.

    The check is conservative: all non-ASCII whitespace, and the tokenizer's space marker, has one of four lead bytes.
    """
    last, second_last, third_last = (
        data.take(ends - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    return (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Text `i` is the concatenation of the `distinct` words at indices `sequence[bounds[i] : bounds[i + 1]]`."""

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = b" ", punctuation: bytes = b""
) -> DictionaryEncodedWords:
    """Split texts into words and dictionary-encode them.

    Splits before each separator that follows a non-whitespace character, and before each `punctuation` byte that
    follows an ASCII letter. Null and empty texts have no words.
    """
    offsets, data = get_offsets_and_bytes(texts.fill_null("").cast(pa.large_string()))
    sep_offsets, punct_offsets = (
        np.flatnonzero(_byte_membership_mask(data, members))
        for members in (separators, punctuation)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        punct_offsets[
            _byte_membership_mask(data[punct_offsets - 1], ascii_letters.encode())
        ]
    ] = True
    is_boundary[sep_offsets[ends_with_non_whitespace(data, sep_offsets)]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
