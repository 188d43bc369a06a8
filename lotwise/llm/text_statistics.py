"""Text statistics as column expressions. None requires a shuffle or costs more than sorting the words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lotwise.llm.columns import WORD, bind, split_lines, null_to_empty, split_words

_NGRAM_SIZE = 3


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Sorting the values must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind(sort_array(values), filter_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ascending `starts`. `least` ignores the null gap at the first start."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Integers sort much faster than strings, so only n-grams with a duplicate hash are compared word by word.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashes = transform(sequence(lit(0), size(words) - _NGRAM_SIZE), pack_hash_and_start)
    candidates = transform(
        _filter_duplicates_by_key(hashes, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    starts = sort_array(
        _filter_duplicates_by_key(candidates, lambda candidate: candidate["words"])[
            "start"
        ]
    )
    return when(
        size(words) > _NGRAM_SIZE, bind(starts, _count_covered_words)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Compute text statistics as a struct of longs. All fields are 0 for a null or empty text.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`, `n_capitals`: the number of `#*$%&|<>` characters and of uppercase letters.
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a duplicate trigram, including its first occurrence.
    """
    text = null_to_empty(text)

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(split_words(text), compute_counts)
