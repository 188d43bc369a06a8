"""Batch sheet ingestion, cleaning and validation."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from lotwise import plant
from lotwise.analytics import spellings
from lotwise.operators import (
    audit_trail,
    cleaning,
    date_orders,
    dedupe,
    imputation,
    quality,
    references,
    stages,
)
from lotwise.operators.gate import CHECKS
from lotwise.plans.ingest import ingest_inbox
from lotwise.plans.validate import ValidationReport, validate_delivery
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import (
    BATCH_SHEET,
    BATCH_WORKBOOKS,
    COATING_EXEMPTIONS,
    DATE_COLUMNS,
    GENERIC_CORRECTIONS,
    LINEAGE,
    MACHINE_COLUMNS,
    STATUS_COLUMNS,
    UNIT_COLUMNS,
    YIELD_COLUMNS,
)
from lotwise.sources.exports import write_exports
from lotwise.sources.landing import land_files
from lotwise.sources.records import Delivery
from lotwise.sources.tables import read_cleaning_lists, read_table, write_table
from lotwise.sources.warehouse import open_star

log = logging.getLogger(__name__)


def _read_batch_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BATCH_SHEET).drop("received_at")


def _read_sheet_with_statuses(spark: SparkSession, folder: str) -> DataFrame:
    parsed_df = cleaning.parse_cells(_read_batch_sheet(spark, folder))
    return cleaning.infer_stage_status(
        parsed_df, read_table(spark, folder, COATING_EXEMPTIONS)
    )


def _ingest_archive(spark: SparkSession, folder: str) -> Delivery:
    with Scratch(spark) as landing:
        land_files(
            read_table(spark, folder, BATCH_WORKBOOKS), landing.path("workbooks")
        )
        return ingest_inbox(
            spark, landing.path("workbooks"), Scratch(spark).path("ingested"), "xlsx"
        )


def _validate_sheets(spark: SparkSession, folder: str) -> ValidationReport:
    return validate_delivery(
        Delivery(_read_batch_sheet(spark, folder)), read_cleaning_lists(spark, folder)
    )


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archived workbooks as files, and read them into one raw table with file and row lineage."""
    return _ingest_archive(spark, folder).rows


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived files that cannot be read as workbooks, with the reason, so they can be requested again."""
    return _ingest_archive(spark, folder).unreadable


def ingest_sheet_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sheet to several CSV files and ingest them into one raw table. The round trip is lossless."""
    with Scratch(spark) as landing:
        write_exports(_read_batch_sheet(spark, folder), landing.path("exports"))
        return ingest_inbox(
            spark, landing.path("exports"), Scratch(spark).path("ingested"), "csv"
        ).rows


def uppercase_sheet_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each row's remarks and machine names to uppercase."""
    return cleaning.uppercase_text(_read_batch_sheet(spark, folder)).select(
        *LINEAGE, *MACHINE_COLUMNS, *STATUS_COLUMNS
    )


def parse_stage_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's four stage dates. Unparseable values become null."""
    return cleaning.parse_dates(_read_batch_sheet(spark, folder)).select(
        *LINEAGE, *DATE_COLUMNS
    )


def doubtful_date_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's date columns whose day/month order is ambiguous or conflicting."""
    return date_orders.filter_uncertain_orders(
        date_orders.date_orders(_read_batch_sheet(spark, folder))
    )


def parse_sheet_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's batch size, unit counts and yields as numbers. Unparseable values become null."""
    return cleaning.parse_numbers(_read_batch_sheet(spark, folder)).select(
        *LINEAGE, "batch_size", *UNIT_COLUMNS, *YIELD_COLUMNS
    )


def flag_yield_overages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's recorded compounding and encapsulation yields, flagging values above 100%."""
    raw_df = _read_batch_sheet(spark, folder).select(
        *LINEAGE, "jo_number", "compounding_yield", "encapsulation_yield"
    )
    return cleaning.flag_overages(cleaning.parse_numbers(raw_df))


def infer_stage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each row's compression, encapsulation and coating status: done, not required or processed outside."""
    return _read_sheet_with_statuses(spark, folder).select(
        *LINEAGE, *(f"{stage}_status" for stage in plant.FINISHING_STAGES)
    )


def impute_stage_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Derive or impute missing yields, and return the yield and its source per row and finishing stage."""
    stage_structs = (
        struct(
            lit(stage).alias("stage"),
            col(f"{stage}_status").alias("status"),
            col(f"{stage}_yield").alias("stage_yield"),
            col(f"{stage}_source").alias("yield_source"),
        )
        for stage in plant.FINISHING_STAGES
    )
    means_df = Scratch(spark).keep(
        cleaning.compute_yield_means(
            cleaning.parse_cells(_read_batch_sheet(spark, folder))
        )
    )
    imputed_df = imputation.impute_yields(
        imputation.derive_yields(_read_sheet_with_statuses(spark, folder)), means_df
    )
    return imputed_df.select(*LINEAGE, inline(array(*stage_structs)))


def correct_generic_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's generic name with known misspellings corrected."""
    raw_df = _read_batch_sheet(spark, folder).select(*LINEAGE, "generic_name")
    return cleaning.correct_generic_names(
        raw_df, read_table(spark, folder, GENERIC_CORRECTIONS)
    )


def dedupe_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw rows, keeping the last per job order and product. Logs input, dropped and remaining counts."""
    observation = Observation()
    deduped_df = Scratch(spark).keep(
        dedupe.keep_last_with_metrics(_read_batch_sheet(spark, folder), observation)
    )
    log.info(
        "%(rows_before)d rows before, %(rows_dropped)d dropped, %(rows_remaining)d remaining",
        observation.get,
    )
    return deduped_df


def dedupe_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input, dropped and remaining row counts for sheet deduplication."""
    return dedupe.dedupe_summary(_read_batch_sheet(spark, folder))


def clean_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All sheets cleaned and deduplicated as one input: typed batch records with their flags."""
    return cleaning.clean_batches(
        _read_batch_sheet(spark, folder),
        read_cleaning_lists(spark, folder),
        Scratch(spark),
    )


def cleaning_audit_trail(
    spark: SparkSession, folder: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Write and return an audit table of every cell that per-file cleaning overwrites, fills or cannot parse."""
    with Scratch(spark) as scratch:
        config = read_cleaning_lists(spark, folder, date_formats)
        audit_df = audit_trail.get_changed_cells(
            _read_batch_sheet(spark, folder), config, scratch
        )
        return write_table(audit_df, Scratch(spark).path("cleaning_audit_trail"))


def unpivot_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each sheet row into five stage rows in fact table format, without imputation or validation."""
    parsed_df = cleaning.flag_overages(
        cleaning.uppercase_text(cleaning.parse_cells(_read_batch_sheet(spark, folder)))
    )
    runs_df = stages.unpivot_stages(parsed_df, [*LINEAGE, "jo_number"])
    value_columns = (
        "machine_name",
        "date_id",
        "actual_output_units",
        col("yield_pct").cast("double"),
    )
    return runs_df.select(*LINEAGE, "stage", "jo_number", *value_columns)


def duplicate_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows with a duplicate job order and product, flagging the one that deduplication keeps."""
    return dedupe.duplicate_rows(_read_batch_sheet(spark, folder))


def missing_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that are missing a field the warehouse requires."""
    return quality.missing_required_fields(_read_batch_sheet(spark, folder))


def done_without_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed stages with no recorded yield, and whether it can be filled when their file is loaded."""
    return quality.done_without_yield(
        cleaning.parse_cells(_read_batch_sheet(spark, folder))
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return cells that violate the warehouse's allowed-value, length, range or calendar constraints."""
    return quality.constraint_violations(_read_batch_sheet(spark, folder))


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet's validation result and invalid record counts. Logs a warning if any sheet fails."""
    return _validate_sheets(spark, folder).files.select(
        "source_file", "rows_read", "rows_kept", *CHECKS, "passed"
    )


def gate_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records flagged by validation, each with the failed check and the cells to fix."""
    return _validate_sheets(spark, folder).findings


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return job orders and machines with conflicting sheet values, where a load would overwrite one version."""
    return references.key_conflicts(_read_batch_sheet(spark, folder))


def unresolved_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products, machines and dates in the sheets that have no match in the stored warehouse."""
    star = open_star(spark, folder)
    corrections = read_table(spark, folder, GENERIC_CORRECTIONS)
    return references.unresolved_references(
        _read_batch_sheet(spark, folder), corrections, star.products, star.machines
    )


def cluster_generic_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the sheets' generic names by near-identical spelling, and suggest one spelling per cluster."""
    return spellings.cluster_generic_spellings(_read_batch_sheet(spark, folder))


def suggest_generic_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest correction list entries by matching each unknown spelling to the closest stored generic name."""
    corrections = read_table(spark, folder, GENERIC_CORRECTIONS)
    products = open_star(spark, folder).products
    return spellings.suggest_corrections(
        _read_batch_sheet(spark, folder), corrections, products
    )
