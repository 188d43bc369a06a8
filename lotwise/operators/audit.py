"""Data quality audits of the stored warehouse. No check assumes key uniqueness or referential integrity.

The fact table is scanned once for row-level checks and lookups against the small dimensions, once for batch-level
checks, and once for its ids.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lag, lit, row_number, struct

from lotwise import plant
from lotwise.functions.routes import at_stage
from lotwise.operators import rules
from lotwise.operators.dimensions import build_date_dimension
from lotwise.operators.rows import find_orphan_rows, find_duplicate_keys, union_all
from lotwise.schemas import (
    CALENDAR,
    FACT,
    JOB_ORDERS,
    MACHINES,
    PRODUCTS,
    STAR_TABLES,
    Table,
)
from lotwise.star import Star

# Fixed-size dimensions referenced by each table. The fact table's job order foreign key is checked at batch level.
_SMALL_PARENT_TABLES = {
    JOB_ORDERS.name: (PRODUCTS,),
    FACT.name: (PRODUCTS, MACHINES, CALENDAR),
}
_ALTERNATE_KEYS = {CALENDAR.name: [("full_date",)]}

_DUPLICATE_STAGE_COUNT_SQL = "count_if(is_second_copy)"
_ORPHAN_FACT_COUNT_SQL = "count_if(jo_id IS NOT NULL AND job_orders IS NULL)"


def _count_failures(df: DataFrame, check_exprs: dict[str, str]) -> DataFrame:
    """Return one (`check_name`, `failures`) row per SQL aggregate, computed in a single pass."""
    map_entries = ", ".join(
        f"'{name}', coalesce({expr}, 0)" for name, expr in check_exprs.items()
    )
    return df.selectExpr(f"map({map_entries}) AS results").select(
        explode("results").alias("check_name", "failures")
    )


def _count(check_name: str, failed_df: DataFrame) -> DataFrame:
    return _count_failures(failed_df, {check_name: "count(*)"})


def _flag_parent_exists(
    df: DataFrame, parent_df: DataFrame, id_column: str
) -> DataFrame:
    return df.join(
        parent_df.selectExpr(id_column, f"true AS known_{id_column}").distinct(),
        id_column,
        "left",
    )


def _orphan_count_sql(id_column: str) -> str:
    return f"count_if({id_column} IS NOT NULL AND known_{id_column} IS NULL)"


def _join_batch_details(star: Star) -> DataFrame:
    """Add batch-level details to each fact row. A job order without fact rows gets one row with null `fact_rows`."""
    stage_window = Window.partitionBy("jo_id").orderBy("stage")
    batch_window = stage_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_lag = [
        lag(struct("stage"), offset).over(stage_window).eqNullSafe(struct("stage"))
        for offset in (1, 2)
    ]
    fact_df = star.fact.select(
        *("jo_id", "date_id", "batch_size"),
        (row_number().over(stage_window) == 1).alias("is_first"),
        (matches_lag[0] & ~matches_lag[1]).alias("is_second_copy"),
        count("*").over(batch_window).alias("fact_rows"),
        at_stage(plant.DRY_BLENDING, "date_id")
        .over(batch_window)
        .alias("blend_date_id"),
    )
    job_orders_df = star.job_orders.groupBy("jo_id").agg(
        count("*").alias("job_orders"), F.max("batch_size").alias("planned_size")
    )
    return fact_df.join(job_orders_df, "jo_id", "full")


def audit_warehouse(star: Star) -> DataFrame:
    """Count failures per check for key uniqueness, referential integrity and batch consistency."""
    machines_df = star.machines.groupBy("machine_id").agg(
        F.max("machine_stage").alias("machine_stage"),
        lit(True).alias("known_machine_id"),
    )
    fact_df = _flag_parent_exists(
        star.fact, build_date_dimension(star.fact.sparkSession), "date_id"
    )
    row_checks = {
        "fact_product": _orphan_count_sql("product_id"),
        "fact_machine": _orphan_count_sql("machine_id"),
        "fact_date": _orphan_count_sql("date_id"),
        "machine_stage": "count_if(machine_stage <> stage)",
        "undated_output": "count_if(actual_output_units IS NOT NULL AND date_id IS NULL)",
    }
    missing_stage_sql = (
        f"fact_rows IS NULL OR is_first AND fact_rows < {len(plant.STAGES)}"
    )
    batch_checks = {
        "fact_key": _DUPLICATE_STAGE_COUNT_SQL,
        "fact_job_order": _ORPHAN_FACT_COUNT_SQL,
        "missing_stage": f"sum(if({missing_stage_sql}, job_orders, 0))",
        "size_copy": "count_if(fact_rows > 0 AND (batch_size IS NULL OR batch_size <> planned_size))",
        "before_blending": "count_if(date_id < blend_date_id)",
    }
    return union_all(
        [
            _count_failures(
                _flag_parent_exists(fact_df, star.products, "product_id").join(
                    machines_df, "machine_id", "left"
                ),
                row_checks,
            ),
            _count_failures(_join_batch_details(star), batch_checks),
            _count(
                "job_order_key", find_duplicate_keys(star.job_orders, JOB_ORDERS.key)
            ),
            _count(
                "job_order_product",
                find_orphan_rows(star.job_orders, star.products, ["product_id"]),
            ),
        ]
    )


def _format_check_name(table: Table, columns: Sequence[str], rule_name: str) -> str:
    return f"{table.name}({', '.join(columns)}): {rule_name}"


def _build_table_checks(
    star: Star, table: Table, value_rules: Sequence[rules.Rule]
) -> list[DataFrame]:
    df = star.read(table)
    unique_keys = dict.fromkeys(
        [
            table.identity,
            *([] if table is FACT else [table.key]),
            *_ALTERNATE_KEYS.get(table.name, []),
        ]
    )
    result_dfs = [
        _count(_format_check_name(table, key, "unique"), find_duplicate_keys(df, key))
        for key in unique_keys
    ]
    check_exprs = {
        _format_check_name(table, [rule.column], rule.name): f"count_if({rule.broken})"
        for rule in value_rules
    }
    for parent in _SMALL_PARENT_TABLES.get(table.name, ()):
        df = _flag_parent_exists(df, star.read(parent), *parent.identity)
        check_exprs[_format_check_name(table, parent.identity, f"in {parent.name}")] = (
            _orphan_count_sql(*parent.identity)
        )
    return (
        [*result_dfs, _count_failures(df, check_exprs)] if check_exprs else result_dfs
    )


def audit_constraints(
    star: Star, value_rules: Mapping[str, Sequence[rules.Rule]] = rules.TABLE_ROW_RULES
) -> DataFrame:
    """Count violations of each stored table's unique keys, foreign keys and `value_rules`.

    The default rules cover all not-null, allowed-value, length and range constraints.
    """
    batch_checks = {
        _format_check_name(FACT, FACT.key, "unique"): _DUPLICATE_STAGE_COUNT_SQL,
        _format_check_name(
            FACT, JOB_ORDERS.identity, f"in {JOB_ORDERS.name}"
        ): _ORPHAN_FACT_COUNT_SQL,
    }
    result_dfs = [_count_failures(_join_batch_details(star), batch_checks)]
    for table in STAR_TABLES:
        result_dfs += _build_table_checks(star, table, value_rules.get(table.name, ()))
    return union_all(result_dfs)
