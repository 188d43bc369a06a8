"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus folder. All stages except the last return
rows with the `documents` schema. Each stage's output is written as Parquet and read back by the next stage.

In every stage, empty input produces empty output, texts of any length are read in full, a null id, language or source
is treated as a regular value, and extra columns pass through unchanged regardless of their names.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit

from lotwise.llm import corpus
from lotwise.llm.columns import unwrap_row, wrap_row
from lotwise.llm.line_dedup import drop_repeated_lines
from lotwise.llm.mixing import mix_sources
from lotwise.llm.packing import pack_pieces
from lotwise.llm.quality_classifier import drop_low_quality
from lotwise.llm.resuming import write_once
from lotwise.llm.simhash import drop_near_duplicates
from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import build_session


def _rewrite(docs: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `transform` and update `text` and `n_chars` on the rows it returns. Other columns are unchanged."""
    row_without_text = col("row").withField("text", lit("")).alias("row")
    transformed = transform(
        wrap_row(docs).select(row_without_text, "row.doc_id", "row.text", "row.source")
    )
    return unwrap_row(
        transformed, text=col("text"), n_chars=length("text").cast("long")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the folder's trusted labels.

    Null texts and texts with no words are dropped. Documents that score exactly at the threshold are kept, and
    duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, corpus.read_trusted_ids(spark, folder), corpus.QUALITY_THRESHOLD
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping each in the document with the largest id.

    No rows are dropped, even if their text is or becomes empty. Duplicate rows count as one document. The quality
    filter is not reapplied, so a copy of another document can continue downstream with only its short lines left;
    `count_truncated_documents` reports how many do.
    """
    return _rewrite(docs, partial(drop_repeated_lines, min_documents=3, min_length=20))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one document per SimHash cluster, using 4-word shingles and a maximum Hamming distance of 4 per link.

    Exactly one row is kept, for the document with the smallest id. Null and empty texts all fall in one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample, downsample and truncate documents so that each source reaches its target share of words.

    Upsampled copies keep their id. Null texts and texts with no words are dropped. Duplicate rows are treated alike.
    """
    return _rewrite(docs, partial(mix_sources, recipe=corpus.default_mix_config(docs)))


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each piece's token `ids` and position in a sequence. `assemble_sequences` concatenates them into rows.

    Every row is packed, including duplicates. A null or empty text produces only the end-of-document token. Other
    columns are dropped.
    """
    pieces = corpus.training_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces, corpus.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is stored under `spark.checkpoint.dir` until the next one is written. The final output is
    retained until the application ends.
    """
    docs = corpus.read_documents(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = Scratch(spark)
        with previous_scratch:
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, folder: str, destination: str) -> dict[str, DataFrame]:
    """Like `run`, but persist every stage's output under `destination` and return the outputs by stage name.

    Stages already completed in `destination` are skipped, so use a new destination when the corpus changes.
    """
    docs = corpus.read_documents(spark, folder)
    source_path = str(SharedPath(spark, folder))
    results = {}
    for name, stage in STAGES:
        docs = results[name] = write_once(
            spark,
            f"{destination}/{name}",
            source_path,
            partial(stage, spark, docs, folder),
        )
    return results


def count_truncated_documents(original_docs: DataFrame, docs: DataFrame) -> int:
    """Count the documents whose text is under 10% of the original length for their `doc_id`."""
    lengths = original_docs.groupBy("doc_id").agg(
        F.min("n_chars").alias("original_chars")
    )
    return (
        docs.select("doc_id", "n_chars")
        .join(lengths, "doc_id")
        .filter("10 * n_chars < original_chars")
        .count()
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into packed training pieces. Repeat the command to take up a build that was interrupted."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("destination", help="where the result of each stage is kept")
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    original_docs = corpus.read_documents(spark, args.folder)
    for name, stage_df in build(spark, args.folder, args.destination).items():
        truncated_count = (
            count_truncated_documents(original_docs, stage_df)
            if "n_chars" in stage_df.columns
            else 0
        )
        print(
            f"{name}: {stage_df.count()} rows"
            + (f", of which {truncated_count} are remnants" if truncated_count else "")
        )


if __name__ == "__main__":
    main()
