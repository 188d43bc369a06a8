"""Tests for low-shuffle lookups on large key sets and for Parquet output size."""

from pathlib import Path

import pytest

from lotwise.operators.lookups import KeyLookup
from lotwise.operators.sieve import Sieve
from lotwise.runtime.scratch import Scratch
from lotwise.sources.tables import write_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import collect_job_metrics


@pytest.mark.parametrize(
    "kind, key_kind", [("long", "long"), ("string", "string"), ("long", "int")]
)
def test_large_key_lookup_matches_semi_and_anti_joins(spark, kind, key_kind):
    table_df = spark.range(12_000).selectExpr(
        f"CAST(nullif(id % 9000 - 99, 0) AS {kind}) AS key"
    )
    keys_df = spark.range(0, 15_000, 3).selectExpr(
        f"CAST(nullif(id % 12000 - 99, 0) AS {key_kind}) AS key"
    )
    lookup = KeyLookup(keys_df)
    assert_same_rows(
        lookup.rows_in(table_df),
        collect_rows(table_df.join(keys_df, "key", "left_semi")),
    )
    assert_same_rows(
        lookup.rows_not_in(table_df),
        collect_rows(table_df.join(keys_df, "key", "left_anti")),
    )


def test_large_sparse_key_lookup_avoids_full_table_shuffle(spark):
    table_df = spark.range(300_000)
    keys_df = spark.range(0, 300_000, 100)
    assert (
        collect_job_metrics(
            spark, lambda: KeyLookup(keys_df).rows_in(table_df).collect()
        ).shuffled
        < 30_000
    )


def test_duplicate_filter_flags_all_duplicates_including_null_keys(spark):
    df = spark.range(5000).selectExpr(
        "nullif(id % 4900, 7) AS number", "string(NULL) AS name"
    )
    duplicate_filter = Sieve.of_repeats(df, Scratch(spark))
    candidate_rows = collect_rows(duplicate_filter.caught(df))
    unique_rows = collect_rows(duplicate_filter.passed(df))
    assert len(candidate_rows) + len(unique_rows) == 5000 and len(candidate_rows) < 400
    assert len(set(unique_rows)) == len(unique_rows) and set(unique_rows).isdisjoint(
        candidate_rows
    )


def test_sequential_ids_compress_to_under_half_a_byte_each(spark, tmp_path):
    write_table(
        spark.range(200_000, numPartitions=1), location := str(tmp_path / "ids")
    )
    assert (
        sum(file.stat().st_size for file in Path(location).glob("*.parquet")) < 100_000
    )
