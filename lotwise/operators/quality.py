"""Row-level data quality checks that report violations in the source sheets."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lotwise import plant
from lotwise.operators import rules
from lotwise.operators.cleaning import is_done, parse_cells
from lotwise.operators.rows import (
    any_of,
    filter_without_pushdown,
    join_null_safe,
    explode_findings,
)
from lotwise.schemas import BATCH_KEY, LINEAGE


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that have every required field and pass all sheet value rules."""
    return filter_without_pushdown(
        parsed,
        ~rules.violates_any(rules.REQUIRED_FIELD_RULES + rules.SHEET_VALUE_RULES),
    )


def with_raw_cells(sheet: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Copy raw cell values to `typed_<column>` so that findings can report them after parsing."""
    return sheet.selectExpr("*", *(f"{column} AS typed_{column}" for column in columns))


def missing_required_fields(sheet: DataFrame) -> DataFrame:
    """Return sheet rows missing a required field, with the required columns' raw values and `missing_fields`."""
    required_columns = rules.REQUIRED_COLUMNS
    parsed = parse_cells(
        with_raw_cells(sheet.select(*LINEAGE, *required_columns), required_columns)
    )
    missing_fields = concat_ws(
        ",", *(when(isnull(column), column) for column in required_columns)
    ).alias("missing_fields")
    raw_columns = (col(f"typed_{column}").alias(column) for column in required_columns)
    return parsed.filter(rules.violates_any(rules.REQUIRED_FIELD_RULES)).select(
        *LINEAGE, *raw_columns, missing_fields
    )


def constraint_violations(
    sheet: DataFrame, constraints: list[rules.Rule] = rules.SHEET_VALUE_RULES
) -> DataFrame:
    """Return one row per sheet cell that violates a rule, with its raw value. Null and unparseable cells pass."""

    def build_finding(rule: rules.Rule) -> tuple[Column, Column]:
        details = f"'{rule.column}' AS column_name, '{rule.name}' AS rule_name, typed_{rule.column} AS cell_text"
        return expr(rule.broken), expr(f"struct({details})")

    parsed = parse_cells(with_raw_cells(sheet, (rule.column for rule in constraints)))
    return explode_findings(parsed, LINEAGE, map(build_finding, constraints))


def done_without_yield(parsed: DataFrame) -> DataFrame:
    """Return completed stages with no recorded yield, and the `remedy` that loading only their file would apply."""

    def is_derivable(stage: str) -> Column:
        return expr(f"{stage}_units IS NOT NULL AND batch_size <> 0")

    def has_yield(stage: str) -> Column:
        return isnotnull(f"{stage}_yield") | (is_derivable(stage) & is_done(stage))

    def build_finding(stage: str) -> tuple[Column, Column]:
        stage_date = col(f"{stage}_date").alias("stage_date")
        details = struct(
            lit(stage).alias("stage"),
            stage_date,
            is_derivable(stage).alias("derivable"),
        )
        return isnull(f"{stage}_yield") & is_done(stage), details

    stages = plant.FINISHING_STAGES
    missing_yields = explode_findings(
        parsed, [*LINEAGE, *BATCH_KEY], map(build_finding, stages)
    )
    file_flags = parsed.groupBy("source_file").agg(
        *(bool_or(has_yield(stage)).alias(f"has_{stage}") for stage in stages)
    )
    file_has_mean = any_of(
        expr(f"stage = '{stage}' AND has_{stage}") for stage in stages
    )
    remedy = (
        when(col("derivable"), plant.DERIVED)
        .when(file_has_mean, plant.IMPUTED)
        .otherwise("NONE")
    )
    joined = join_null_safe(missing_yields, file_flags, ["source_file"], "left")
    return joined.select(
        *LINEAGE, "stage", *BATCH_KEY, "stage_date", remedy.alias("remedy")
    )
