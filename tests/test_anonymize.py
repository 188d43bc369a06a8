"""Tests for the anonymized warehouse copy for external analysts. All secrets here are dummy values."""

import hmac
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lotwise.cli import EXIT_FAILURE, SECRET_ENV_VAR, main
from lotwise.functions.aliases import alias_of
from lotwise.plans import anonymize
from lotwise.plans.anonymize import publish_anonymized
from lotwise.plans.refresh import IntegrityError
from lotwise.plans.setup import create_warehouse
from lotwise.queries import reports, warehouse
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.warehouse import run_sql
from tests.support.compare import assert_matches_sql, connect, collect_rows
from tests.support.tables import batch, make_star_tables, write_folder

SECRET = b"correct horse"


def reference_alias(text: str, prefix: str, secret: bytes = SECRET) -> str:
    return (
        prefix + hmac.new(secret, (prefix + text).encode(), "sha256").hexdigest()[:32]
    )


@pytest.mark.parametrize("secret", [b"a", SECRET, bytes(range(64)), bytes(range(200))])
def test_alias_matches_hmac_sha256_of_exact_text(spark, secret):
    texts = ["", "a", "A", "a ", "é😀\0"]
    aliases_df = spark.tvf.explode(lit(texts)).select(
        alias_of(col("col"), "P-", secret)
    )
    assert collect_rows(aliases_df) == [
        (reference_alias(text, "P-", secret),) for text in texts
    ]


def test_anonymized_copy_applies_aliases_and_preserves_rows_and_ids(
    spark, awkward_folder
):
    anonymized_df = warehouse.publish_anonymized_warehouse(
        spark, awkward_folder, SECRET
    )
    connection = connect(awkward_folder)
    assert_matches_sql(
        anonymized_df.drop("jo_alias", "product_alias"),
        connection,
        "publish_anonymized_warehouse_without_aliases",
    )
    originals = connection.sql(
        "SELECT fact_id, jo_number, product_name FROM fact_batch_production JOIN dim_product USING (product_id) "
        "JOIN dim_job_order USING (jo_id)"
    )
    expected = {
        (fact_id, reference_alias(jo, "BATCH-"), reference_alias(name, "PRODUCT-"))
        for fact_id, jo, name in originals.fetchall()
    }
    assert (
        set(collect_rows(anonymized_df, "fact_id", "jo_alias", "product_alias"))
        == expected
    )


def test_anonymized_copy_supports_reports_and_sql_and_leaks_no_identifiers(
    spark, small_folder, tmp_path, monkeypatch
):
    monkeypatch.setenv(SECRET_ENV_VAR, SECRET.decode())
    assert main(["anonymize", small_folder, str(tmp_path)]) == 0
    connection = connect(small_folder)
    for report in (
        reports.loss_by_form,
        reports.machine_yield,
        reports.below_target_rate,
    ):
        assert_matches_sql(report(spark, str(tmp_path)), connection, report.__name__)
    assert (
        "jo_alias"
        in run_sql(spark, str(tmp_path), "SELECT * FROM dim_job_order").columns
    )

    columns = {
        "jo_number": "dim_job_order",
        "lot_number": "dim_job_order",
        "source_file": "fact_batch_production",
    }
    queries = (
        f"SELECT {name} FROM {table}"
        for name, table in (columns | {"product_name": "dim_product"}).items()
    )
    sensitive_values = {
        value for query in queries for (value,) in connection.sql(query).fetchall()
    } - {None}
    published_columns = [
        column
        for file in tmp_path.rglob("*.parquet")
        for column in pq.ParquetFile(file).read()
    ]
    assert published_columns and all(
        sensitive_values.isdisjoint(column.to_pylist()) for column in published_columns
    )
    assert not any(
        SECRET in file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )


def write_input_tables(tmp_path: Path, **overrides) -> str:
    (tmp_path / "tables").mkdir()
    return write_folder(
        tmp_path / "tables", **make_star_tables([batch("A"), batch("B")]) | overrides
    )


@pytest.mark.parametrize("alias", [lambda text, *_: lit("same"), lambda text, *_: text])
def test_publish_aborts_if_aliases_collide_or_match_original_values(
    spark, tmp_path, monkeypatch, alias
):
    monkeypatch.setattr(anonymize, "alias_of", alias)
    with pytest.raises(
        IntegrityError, match="product_alias: unambiguous.*jo_alias: unambiguous"
    ):
        publish_anonymized(
            spark, write_input_tables(tmp_path), str(tmp_path / "copy"), SECRET
        )
    assert not (tmp_path / "copy").exists()


def test_publish_rejects_broken_foreign_keys_warehouse_destination_and_missing_secret(
    spark, tmp_path, monkeypatch
):
    folder = write_input_tables(tmp_path, dim_job_order=[])
    output_path = str(tmp_path / "copy")
    with pytest.raises(IntegrityError, match="in dim_job_order"):
        publish_anonymized(spark, folder, output_path, SECRET)
    for destination in (
        f"{folder}/copy",
        create_warehouse(spark, str(tmp_path / "plant")).root,
    ):
        with pytest.raises(ValueError, match="apart from the warehouse|not anonymized"):
            publish_anonymized(spark, folder, destination, SECRET)
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    assert (
        main(["anonymize", folder, output_path]) == EXIT_FAILURE
        and Snapshot.open(spark, output_path).version == 0
    )
