"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(null_to_empty(text), "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. `lower` is much faster but also changes other letters, so it needs ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def long_to_hex(number: Column) -> Column:
    """Format a 64-bit long as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(number), 16, "0"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Array functions would otherwise re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def identity(doc_id: Column, text: Column) -> Column:
    """Build a compact, non-null document join key that distinguishes different texts with the same id."""
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("text_hash"))


def wrap_row(docs: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct so their names cannot collide with an operator's temporary columns."""
    return docs.select(struct("*").alias("row"))


def unwrap_row(wrapped: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo `wrap_row`. Each new column replaces the existing column of the same name, or is appended."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")
