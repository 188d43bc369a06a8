"""Cell-level audit trail that records every source value changed or discarded by cleaning."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from lotwise import plant
from lotwise.functions import cells
from lotwise.operators.cleaning import (
    UPPER_CASE_MACHINES,
    CleaningLists,
    apply_row_level_cleaning,
    parse_sheet,
    compute_yield_means,
)
from lotwise.operators.quality import with_raw_cells
from lotwise.operators.rows import join_null_safe, explode_findings
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import DATE_COLUMNS, LINEAGE, SHEET_HEADERS, UNIT_COLUMNS

_IMPUTATION_KEYS = ("product_name", "batch_size")

type _Finding = tuple[Column, Column]


def _raw_column(column: str) -> Column:
    return col(f"typed_{column}")


def _classify_change(
    column: str, is_text: bool = False, **conditions: Column
) -> _Finding:
    """Build the finding for a cell, using the name of the first matching condition as its `change_kind`."""
    change_kind = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    details = struct(
        lit(column).alias("column_name"),
        change_kind.alias("change_kind"),
        _raw_column(column).alias("cell_text"),
        (col(column) if column.endswith("_yield") else lit(None))
        .cast("double")
        .alias("new_yield"),
        (col(column) if is_text else lit(None)).cast("string").alias("new_text"),
    )
    return change_kind.isNotNull(), details


def _is_unparseable(column: str) -> Column:
    return isnull(column) & ~cells.is_blank(_raw_column(column))


def _differs_from_raw(column: str) -> Column:
    return col(column) != _raw_column(column)


def _iter_row_level_changes() -> Iterator[_Finding]:
    for column in ("batch_size", *UNIT_COLUMNS, "compounding_yield", *DATE_COLUMNS):
        yield _classify_change(column, unreadable=_is_unparseable(column))
    yield _classify_change(
        "generic_name", is_text=True, corrected=_differs_from_raw("generic_name")
    )
    for column in (*UPPER_CASE_MACHINES, "compounding_status"):
        yield _classify_change(
            column, is_text=True, upper_cased=_differs_from_raw(column)
        )
    for stage in plant.FINISHING_STAGES:
        status_column = f"{stage}_status"
        yield_column = f"{stage}_yield"
        source = col(f"{stage}_source")
        is_inferred = ~cells.upper_case(_raw_column(status_column)).eqNullSafe(
            col(status_column)
        )
        yield _classify_change(
            status_column,
            is_text=True,
            inferred=is_inferred,
            upper_cased=_differs_from_raw(status_column),
        )
        conditions = {
            "derived": source == plant.DERIVED,
            "imputed": source == plant.IMPUTED,
        }
        conditions["unreadable"] = _is_unparseable(yield_column)
        if stage == plant.COATING:
            conditions["rescaled"] = (
                cells.to_lenient_number(_raw_column(yield_column)) > cells.PERCENT_ABOVE
            )
        yield _classify_change(yield_column, **conditions)


def _get_imputation_changes(pending_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Resolve changes for cells pending imputation. With no mean, a cell is 'unreadable', or omitted if it was blank."""
    when_clauses = " ".join(
        f"WHEN '{stage}_yield' THEN {stage}_mean" for stage in plant.FINISHING_STAGES
    )
    mean = expr(f"CASE column_name {when_clauses} END")
    change_kind = when(mean.isNotNull(), "imputed").when(
        ~cells.is_blank(col("cell_text")), "unreadable"
    )
    joined_df = join_null_safe(
        pending_df, means_df, ["source_file", *_IMPUTATION_KEYS], "left"
    )
    changes_df = joined_df.withColumns({"change_kind": change_kind, "new_yield": mean})
    return changes_df.select(*pending_df.columns).dropna(subset="change_kind")


def get_changed_cells(
    sheet: DataFrame, lists: CleaningLists, scratch: Scratch
) -> DataFrame:
    """Return one row per cell changed by cleaning each file independently, including duplicate and invalid rows.

    `change_kind` is 'derived' or 'imputed' for a filled yield, 'unreadable' for an unparseable number or date,
    'rescaled' for a coating yield entered as a percentage, 'corrected' for a generic name, 'inferred' for a status that
    differs by more than case, and 'upper_cased' for any other text. `cell_text` holds the raw value, and `new_yield` or
    `new_text` the cleaned value. The sheet is scanned twice, and only the few cells pending imputation are shuffled.
    """
    parsed_df = parse_sheet(with_raw_cells(sheet, SHEET_HEADERS), lists)
    findings_df = explode_findings(
        apply_row_level_cleaning(parsed_df, lists),
        [*LINEAGE, *_IMPUTATION_KEYS],
        _iter_row_level_changes(),
    )
    jobs = (
        partial(scratch.keep, df)
        for df in (findings_df, compute_yield_means(parsed_df, ["source_file"]))
    )
    (changes_df, means_df), needs_imputation = (
        run_concurrently(sheet.sparkSession, jobs),
        col("change_kind") == "imputed",
    )
    return (
        changes_df.filter(~needs_imputation)
        .unionByName(
            _get_imputation_changes(changes_df.filter(needs_imputation), means_df)
        )
        .drop(*_IMPUTATION_KEYS)
    )
