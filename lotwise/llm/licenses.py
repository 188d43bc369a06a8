"""Fuzzy detection of license notices in documents, tolerating misspellings and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so every match must contain at least one seed exactly. All
seeds are searched in one Aho-Corasick pass, and only the few word spans around each hit are verified, using the regex
library's fuzzy matching. Texts and notices are normalised to words separated by single spaces, so differences in case,
punctuation and line breaks do not count as edits.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import cache
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode_outer,
    forall,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from lotwise.llm.columns import bind, unwrap_row, wrap_row
from lotwise.llm.notices import NOTICES, Notice
from lotwise.schemas import INT, LONG, TEXT, schema_of

_SPAN_SCHEMA = schema_of(
    start=LONG, end=LONG, word=LONG, label=TEXT, phrase=TEXT, edits=INT
)
_SCAN_SCHEMA = schema_of(n_words=LONG, notices=ArrayType(_SPAN_SCHEMA))
# Lowercases ASCII letters and maps every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Span(NamedTuple):
    """A matched notice: its code point offsets (end exclusive), the index of its first `word`, and its edit count."""

    start: int
    end: int
    word: int
    label: str
    phrase: str
    edits: int


def _collapse_whitespace(normalised: bytes) -> str:
    return b" ".join(normalised.split()).decode(errors="replace")


def _word_bounds(normalised: str) -> np.ndarray:
    """Return the start offsets and the end offsets of the words."""
    in_word = np.frombuffer(normalised.encode("utf-32-le"), "<u4") != 0x20
    return (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )


class Scanner:
    """Scans individual texts for a set of notices. Raises ValueError if a notice is too short to split into seeds."""

    def __init__(self, notices: Sequence[Notice]):
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            notice = notice._replace(
                phrase=_collapse_whitespace(
                    notice.phrase.encode().translate(_NORMALIZATION_TABLE)
                )
            )
            length, num_seeds = len(notice.phrase), notice.max_edits + 1
            if not 0 < num_seeds <= length:
                raise ValueError(f"{notice} must have more characters than edits")
            literal = regex.escape(notice.phrase)
            self._patterns[notice] = [
                regex.compile(f"(?:{literal}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
            for start, end in pairwise(
                length * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Span]]:
        """Return the word count of a UTF-8 text and its matched notices, ordered by position."""
        normalised = text.translate(_NORMALIZATION_TABLE)
        collapsed = _collapse_whitespace(normalised)
        word_count = collapsed.count(" ") + bool(collapsed)
        if not (matches := sorted(self._matches(collapsed))):
            return word_count, []
        collapsed_starts, _ = _word_bounds(collapsed)
        starts, ends = _word_bounds(normalised.decode(errors="replace"))
        spans, matched_words = [], defaultdict(set)
        for edits, start, end, notice in matches:
            words = range(*collapsed_starts.searchsorted([start, end]))
            if edits == 0 or matched_words[notice].isdisjoint(words):
                matched_words[notice].update(words)
                spans.append(
                    Span(
                        int(starts[words[0]]),
                        int(ends[words[-1]]),
                        words[0],
                        notice.label,
                        notice.phrase,
                        edits,
                    )
                )
        return word_count, sorted(spans)

    def _candidates(self, text: str) -> Iterator[tuple[Notice, int, int]]:
        """Yield word-aligned spans whose bounds are within `max_edits` of the position implied by a seed hit."""
        for hit_end, entries in self._seeds.iter(text) if self._patterns else ():
            for notice, seed_end in entries:
                expected_start = hit_end + 1 - seed_end
                max_edits = notice.max_edits
                expected_end = expected_start + len(notice.phrase)
                start_range = range(
                    max(0, expected_start - max_edits),
                    min(len(text), expected_start + max_edits + 1),
                )
                end_range = range(
                    max(1, expected_end - max_edits),
                    min(len(text), expected_end + max_edits) + 1,
                )
                starts = [
                    pos for pos in start_range if pos == 0 or text[pos - 1] == " "
                ]
                ends = [
                    pos for pos in end_range if pos == len(text) or text[pos] == " "
                ]
                for start, end in product(starts, ends):
                    if abs(end - start - len(notice.phrase)) <= max_edits:
                        yield notice, start, end

    def _matches(self, text: str) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield the candidates that match their notice within `max_edits`, each with its edit distance."""
        for notice, start, end in set(self._candidates(text)):
            candidate, patterns = text[start:end], self._patterns[notice]
            if patterns[-1].fullmatch(candidate):
                min_edits = next(
                    edits
                    for edits, pattern in enumerate(patterns)
                    if pattern.fullmatch(candidate)
                )
                yield min_edits, start, end, notice


@cache
def _get_scanner(notices: tuple[Notice, ...]) -> Scanner:
    return Scanner(notices)


def _scan(text: Column, notices: tuple[Notice, ...]) -> Column:
    @arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(notices)
        return pa.array(
            [scanner.scan(value.as_py() or b"") for value in texts],
            to_arrow_type(_SCAN_SCHEMA),
        )

    return scan(text.cast("binary"))


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words`, matched `notices` (as `Span`s), their sorted distinct `licenses` and `license_score` to each row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, and matches always align to word boundaries.
    Every exact match is reported. A fuzzy match is reported unless it shares a word with a better match of the same
    notice; ties go to the earlier and then the shorter match. The score is 1 - edits / characters for the best match,
    or 0 if there is none, as with null or empty text. Duplicate rows are preserved.

    Raises ValueError if a notice has no more characters than allowed edits. Texts are read once, in full, and are
    never shuffled.
    """
    _get_scanner(notices := tuple(notices))
    matches = col("scan.notices")
    similarities = transform(
        matches, lambda span: 1 - span["edits"] / F.length(span["phrase"])
    )
    return unwrap_row(
        wrap_row(docs).withColumn("scan", _scan(col("row.text"), notices)),
        n_words=col("scan.n_words"),
        notices=matches,
        licenses=sort_array(array_distinct(matches["label"])),
        license_score=coalesce(array_max(similarities), lit(0.0)),
    )


def filter_by_license(
    docs: DataFrame,
    allowed: Collection[str],
    keep_unmarked: bool = True,
    notices: Sequence[Notice] = NOTICES,
) -> DataFrame:
    """Keep rows whose detected licenses are all `allowed`, including, by default, rows with no detected license.

    The strictest notice applies: `CC BY-NC` matches both `cc-by` and `cc-by-nc`, so allowing the first is not enough.
    Null or empty text has no license, and duplicate rows are evaluated independently. Rows are returned unchanged,
    without a shuffle. Raises ValueError for an allowed label that no notice has, since a misspelt label would silently
    drop the documents it was meant to keep.
    """
    _get_scanner(notices := tuple(notices))
    if unknown := set(allowed) - {notice.label for notice in notices}:
        raise ValueError(f"no notice has the label {min(unknown)!r}")
    labels = _scan(col("text"), notices)["notices"]["label"]

    def is_allowed(detected: Column) -> Column:
        return forall(detected, lambda label: label.isin(*allowed)) & (
            (size(detected) > 0) | lit(keep_unmarked)
        )

    return docs.filter(bind(labels, is_allowed))


def summarize_licenses(scanned: DataFrame, by: str = "source") -> DataFrame:
    """Count `documents` and `words` per `group` and `license`, to show how much data a license policy would drop.

    `inexact` counts the documents with only fuzzy matches for the license, which are the ones to review. A document
    is counted once per license, or under a null license if it has none. Null is treated as a regular group, duplicate
    rows are each counted, and empty input produces empty output. Only partial aggregates are shuffled.
    """
    license_col = explode_outer("licenses").alias("license")
    exploded = scanned.select(col(by).alias("group"), "n_words", "notices", license_col)
    is_exact = exists(
        "notices", lambda span: (span["label"] == col("license")) & (span["edits"] == 0)
    )
    return exploded.groupBy("group", "license").agg(
        count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        count_if(isnotnull("license") & ~is_exact).alias("inexact"),
    )
