"""Readers for a corpus stored as a folder of Parquet tables, and defaults shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from lotwise.llm.mixing import MixConfig, cycled_weights
from lotwise.llm.token_pieces import tokenize_and_chunk

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `embeddings` table, with columns `vec_id` and `embedding`."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% whose labels are held out for evaluation. False for a null id."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(False))


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids marked as good quality in the `labels` table, excluding the held-out set."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.filter((col("quality") == 1) & ~held_out(col("doc_id"))).select(
        "doc_id"
    )


def default_mix_config(docs: DataFrame) -> MixConfig:
    """Build the default mix: the input's word count, source weights cycling through 5, 2, 1, and at most 3 epochs."""
    return MixConfig(cycled_weights(docs, (5, 2, 1)), share=1.0, max_epochs=3)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Encode documents with the training tokenizer and split the token ids into chunks of at most one sequence."""
    return tokenize_and_chunk(
        docs, tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
