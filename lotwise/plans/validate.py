"""Pre-load sheet validation: a dry run of the validation gate and a review of date orders."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from lotwise.operators import date_orders, gate
from lotwise.operators.cleaning import CleaningLists
from lotwise.runtime.scratch import Scratch
from lotwise.sources.records import Delivery
from lotwise.sources.tables import write_table

log = logging.getLogger(__name__)


class ValidationReport(NamedTuple):
    """Per-file validation results, the invalid and duplicate records, and the number of rejected files."""

    files: DataFrame
    findings: DataFrame
    refused_files: int


class DateReview(NamedTuple):
    """The inferred day/month order per file and date column, the uncertain orders, and the parsed date cells."""

    orders: DataFrame
    doubtful: DataFrame
    cells: DataFrame


def get_file_results(delivery: Delivery, checked_df: DataFrame) -> DataFrame:
    """Return a validation result for each sheet in the delivery, and for each unreadable, empty or export file.

    Unreadable files are rejected. Files with no batch records pass, with 0 rows read and an explanatory `reason`.
    Exports pass with null counts, since their rows are validated and counted under their source sheets.
    """
    summary_df = gate.file_verdicts(checked_df)
    if delivery.files is None:
        return summary_df
    files_df = delivery.files.selectExpr(
        "file_name AS source_file",
        "row_count",
        "reason AS refusal",
        "file_size",
        "modified_ns",
    )
    default_reason = expr(
        "if(row_count = 0, 'no batch records', 'export of ' || row_count || ' rows')"
    )
    zero_if_empty = when(isnull("refusal") & (col("row_count") == 0), 0)
    result_columns = {
        name: coalesce(name, zero_if_empty)
        for name in ("rows_read", "rows_kept", *gate.CHECKS)
    } | {
        "passed": isnull("refusal") & coalesce("passed", lit(True)),
        "reason": coalesce("refusal", "reason", when(isnull("passed"), default_reason)),
    }
    return (
        summary_df.join(files_df, "source_file", "full")
        .withColumns(result_columns)
        .drop("row_count", "refusal")
    )


def validate_delivery(delivery: Delivery, lists: CleaningLists) -> ValidationReport:
    """Clean and validate every file as a load would, without accessing a warehouse. Warns if any file fails."""
    scratch = Scratch(delivery.rows.sparkSession)
    checked_df = gate.check_records(delivery.rows, lists, scratch, with_values=False)
    results_df = get_file_results(delivery, checked_df)
    rejected_count = results_df.filter("NOT passed").count()
    if rejected_count:
        log.warning("%d files fail the validation gate", rejected_count)
    return ValidationReport(results_df, gate.findings(checked_df), rejected_count)


def review_dates(sheet_df: DataFrame, output_path: str) -> DateReview:
    """Write the result of `date_orders` to a new location. Warns if any order is ambiguous or conflicting."""
    orders_df = write_table(date_orders.date_orders(sheet_df), output_path)
    uncertain_df = date_orders.filter_uncertain_orders(orders_df)
    if count := uncertain_df.count():
        log.warning(
            "the order of day and month is in doubt in %d columns of the files; see %s",
            count,
            output_path,
        )
    return DateReview(
        orders_df, uncertain_df, date_orders.parse_date_cells(sheet_df, orders_df)
    )


def resolve_date_orders(
    df: DataFrame, lists: CleaningLists, report_path: str
) -> tuple[DataFrame, CleaningLists]:
    """Infer, report and apply date orders once, if enabled in the config, for jobs that read the sheet repeatedly."""
    if not lists.infer_date_order:
        return df, lists
    orders_df = review_dates(df, report_path).orders
    return date_orders.normalize_to_month_first(df, orders_df), lists._replace(
        infer_date_order=False
    )
