"""From hand-typed sheet rows to typed batch records."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lotwise import plant
from lotwise.functions import cells
from lotwise.operators.date_orders import date_orders, normalize_to_month_first
from lotwise.operators.dedupe import keep_last
from lotwise.operators.imputation import (
    derive_yields,
    compute_fallback_means,
    impute_yields,
)
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import (
    BATCH_KEY,
    DATE_COLUMNS,
    LINEAGE,
    STATUS_COLUMNS,
    UNIT_COLUMNS,
)

# Granulator and blender names keep their original case.
UPPER_CASE_MACHINES = tuple(f"{stage}_machine" for stage in plant.FINISHING_STAGES)
PLAIN_NUMBER_COLUMNS = (
    *UNIT_COLUMNS,
    "compounding_yield",
    "compression_yield",
    "encapsulation_yield",
)
OVERAGE_SECTIONS = ("compounding", "encapsulation")

CLEAN_COLUMNS = (
    *LINEAGE,
    *(
        "jo_number",
        "product_name",
        "generic_name",
        "dosage_form",
        "batch_size",
        "lot_number",
    ),
    *(
        "granulator",
        "blender",
        "compounding_date",
        "compounding_yield",
        "compounding_status",
    ),
    *(
        f"{stage}_{field}"
        for stage in plant.FINISHING_STAGES
        for field in ("machine", "date", "units", "yield", "status", "source")
    ),
    *(f"{section}_overage" for section in OVERAGE_SECTIONS),
)

Conversion = Callable[[Column], Column]


class CleaningLists(NamedTuple):
    """Cleaning options and manually maintained lookup tables: generic name corrections and coating exemptions.

    `date_formats` lists Spark datetime patterns that the plant uses in addition to the standard formats.
    With `infer_date_order`, slash dates are parsed day first in each file's columns that are inferred to be day first.
    """

    corrections: DataFrame
    exemptions: DataFrame
    date_formats: Sequence[str] = ()
    infer_date_order: bool = False


@lru_cache(maxsize=256)
def _get_cached_conversion(
    context: SparkContext, column: str, conversion: Conversion
) -> Column:
    """Cache a conversion per SparkContext: a parser takes hundreds of JVM calls to build, and each micro-batch needs it."""
    return conversion(col(column))


def _apply_conversions(df: DataFrame, conversions: dict[str, Conversion]) -> DataFrame:
    """Apply each conversion to its column. Missing columns are skipped."""
    context = df.sparkSession.sparkContext
    existing_columns = conversions.keys() & df.columns
    return df.withColumns(
        {
            name: _get_cached_conversion(context, name, conversions[name])
            for name in existing_columns
        }
    )


def uppercase_text(
    sheet: DataFrame, columns: Sequence[str] = (*UPPER_CASE_MACHINES, *STATUS_COLUMNS)
) -> DataFrame:
    """Convert statuses and machine names to upper case, without trimming. Missing columns are skipped."""
    return _apply_conversions(sheet, dict.fromkeys(columns, cells.upper_case))


def parse_dates(
    sheet: DataFrame, columns: Sequence[str] = DATE_COLUMNS, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse date columns, setting unparseable values to null. Missing columns are skipped.

    Values that match none of the three standard formats fall back to `formats`, such as 'd-MMM-yyyy'.
    """
    return _apply_conversions(sheet, dict.fromkeys(columns, cells.day_reader(*formats)))


def parse_numbers(
    sheet: DataFrame,
    integer_columns: Sequence[str] = ("batch_size",),
    number_columns: Sequence[str] = PLAIN_NUMBER_COLUMNS,
    percent_columns: Sequence[str] = ("coating_yield",),
) -> DataFrame:
    """Parse numeric columns, setting unparseable values to null. Missing columns are skipped.

    `percent_columns` hold yields that may also be entered as '96,21%' or '96.21'; they are normalized to fractions.
    """
    parsers = (
        dict.fromkeys(integer_columns, cells.to_whole_number)
        | dict.fromkeys(number_columns, cells.to_number)
        | dict.fromkeys(percent_columns, cells.to_lenient_number)
    )
    return _apply_conversions(
        _apply_conversions(sheet, parsers),
        dict.fromkeys(percent_columns, cells.as_fraction),
    )


def parse_cells(sheet: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the sheet's date and numeric columns, leaving text columns unchanged."""
    return parse_numbers(parse_dates(sheet, formats=date_formats))


def parse_sheet(sheet: DataFrame, lists: CleaningLists) -> DataFrame:
    """Run `parse_cells` with the configured date formats and optional date order inference."""
    normalized_df = (
        normalize_to_month_first(sheet, date_orders(sheet))
        if lists.infer_date_order
        else sheet
    )
    return parse_cells(normalized_df, lists.date_formats)


def flag_overages(parsed_df: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Flag compounding and encapsulation yields above `threshold` for investigation, without correcting them."""
    flags = {
        f"{section}_overage": col(f"{section}_yield") > threshold
        for section in OVERAGE_SECTIONS
    }
    return parsed_df.withColumns(
        {name: coalesce(is_overage, lit(False)) for name, is_overage in flags.items()}
    )


def is_done(stage: str) -> Column:
    """Check whether a finishing stage has a date or the status DONE (case-insensitive). Expects parsed rows."""
    return expr(f"upper({stage}_status) <=> '{plant.DONE}' OR {stage}_date IS NOT NULL")


def infer_stage_status(
    parsed_df: DataFrame, exemptions_df: DataFrame, fill_blank: bool = True
) -> DataFrame:
    """Replace the free-text remark of each finishing stage by DONE, NOT REQUIRED or PROCESSED OUTSIDE.

    A stage that isn't done is not required if it is off the form's route, or is the coating of a product in
    `exemptions`. Otherwise it must have run at another site. With `fill_blank` off, a null remark stays null.
    """
    dosage_form = col("dosage_form")
    exempt_by_stage = {
        plant.COMPRESSION: dosage_form == plant.CAPSULE,
        plant.ENCAPSULATION: dosage_form != plant.CAPSULE,
        plant.COATING: dosage_form.isin(plant.CAPSULE, *plant.UNCOATED_TABLETS)
        | col("is_exempt"),
    }

    def infer_status(stage: str) -> Column:
        fallback_status = when(exempt_by_stage[stage], plant.NOT_REQUIRED).otherwise(
            plant.PROCESSED_OUTSIDE
        )
        inferred_status = when(is_done(stage), plant.DONE).otherwise(fallback_status)
        return (
            inferred_status
            if fill_blank
            else when(col(f"{stage}_status").isNotNull(), inferred_status)
        )

    exempt_products_df = exemptions_df.select(
        "product_name", lit(True).alias("is_exempt")
    ).distinct()
    statuses = {
        f"{stage}_status": infer_status(stage) for stage in plant.FINISHING_STAGES
    }
    return (
        parsed_df.join(exempt_products_df, "product_name", "left")
        .withColumns(statuses)
        .select(*parsed_df.columns)
    )


def correct_generic_names(sheet: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Correct generic names that exactly match a known misspelling and set `was_corrected`. Corrections don't chain."""
    raw_name = col("generic_name")
    corrected_name = coalesce("corrected_name", raw_name)
    return (
        sheet.join(
            corrections_df.select("raw_name", "corrected_name"),
            raw_name == col("raw_name"),
            "left",
        )
        .withColumns(
            {
                "generic_name": corrected_name,
                "was_corrected": ~corrected_name.eqNullSafe(raw_name),
            }
        )
        .drop("raw_name", "corrected_name")
    )


def apply_row_level_cleaning(parsed_df: DataFrame, lists: CleaningLists) -> DataFrame:
    """Apply all row-level cleaning steps. Yields that need mean imputation are flagged but not yet filled."""
    derived_df = derive_yields(
        infer_stage_status(flag_overages(parsed_df), lists.exemptions)
    )
    corrected_df = correct_generic_names(derived_df, lists.corrections).drop(
        "was_corrected"
    )
    return uppercase_text(corrected_df, [*UPPER_CASE_MACHINES, "compounding_status"])


def compute_yield_means(
    parsed_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Run `compute_fallback_means` on parsed rows, including duplicates. Only the DONE status needs to be inferred."""
    done_statuses = {
        f"{stage}_status": when(is_done(stage), plant.DONE)
        for stage in plant.FINISHING_STAGES
    }
    return compute_fallback_means(
        derive_yields(parsed_df.withColumns(done_statuses)), partition_by
    )


def clean_batches(
    sheet: DataFrame, lists: CleaningLists, scratch: Scratch
) -> DataFrame:
    """Clean all sheets as one input and keep the last record per batch and product. Invalid records are retained.

    The means are materialized first so that Spark knows how small they are when it plans the join.
    """
    parsed_df = parse_sheet(sheet, lists)
    imputed_df = impute_yields(
        apply_row_level_cleaning(parsed_df, lists),
        scratch.keep(compute_yield_means(parsed_df)),
    )
    return keep_last(imputed_df.selectExpr(*CLEAN_COLUMNS), BATCH_KEY)
