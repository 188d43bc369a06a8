"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)

from lotwise.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    bind,
    identity,
    split_lines,
    unwrap_row,
    wrap_row,
)
from lotwise.runtime.scratch import Scratch


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the `document`, `position` and `hash` of each line with at least `min_length` characters once trimmed."""

    def hash_line(trimmed: Column) -> Column:
        # Use 128 bits, since a 64-bit hash would collide thousands of times across a trillion lines.
        return when(
            length(trimmed) >= min_length,
            unhex(substring(sha2(ascii_lower(trimmed), 256), 1, 32)),
        )

    hashes = transform(
        split_lines("text"), lambda line: bind(btrim(line, lit(WHITE_SPACE)), hash_line)
    )
    # Hash before exploding. In the same select as the generator, the full text would be rehashed for every line.
    hashed = docs.select(
        identity(col("doc_id"), col("text")).alias("document"), hashes.alias("hashes")
    )
    return hashed.select(
        "document", posexplode_outer("hashes").alias("position", "hash")
    ).dropna(subset="hash")


def _remove_lines(lines: Column, positions: Column) -> Column:
    remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
    return array_join(transform(remaining, lambda position: lines[position]), "\n")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping each only in the one with the largest id.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. Lines shorter than `min_length`
    code points after trimming are always kept. Returns every row with its `text` rewritten, plus `n_lines` (the
    original line count) and `n_dropped`.

    Null or empty text counts as one empty line and is left unchanged; a text with all lines dropped becomes empty.
    Rows with the same id and text count as one document and get the same result. A null id sorts lowest, and ties
    between different texts with the same id are broken by a hash of the text.

    Only hashes and positions are shuffled to find the duplicates, and counting a common line is spread across tasks.
    The texts are shuffled at most once, for the join with the positions to drop.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        hashed = scratch.keep(_hashed_lines(docs, min_length))
        counts = hashed.groupBy("hash").agg(
            count_distinct("document").alias("n"), F.max("document").alias("owner")
        )
        repeated = scratch.keep(counts.filter(col("n") >= min_documents).drop("n"))
        duplicates = hashed.join(repeated, "hash").filter(
            col("document") != col("owner")
        )
        to_drop = Scratch(spark).keep(
            duplicates.groupBy("document").agg(
                collect_set("position").alias("positions")
            )
        )

    text = col("row.text")
    positions = col("positions")
    joined = (
        wrap_row(docs)
        .withColumn("document", identity(col("row.doc_id"), text))
        .join(to_drop, "document", "left")
    )
    return unwrap_row(
        joined,
        text=when(positions.isNull(), text).otherwise(
            bind(split_lines(text), lambda lines: _remove_lines(lines, positions))
        ),
        n_lines=size(split_lines(text)).cast("long"),
        n_dropped=coalesce(array_size(positions), lit(0)).cast("long"),
    )
