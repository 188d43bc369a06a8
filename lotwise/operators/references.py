"""Key conflict and referential integrity checks for sheets to be loaded into the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from lotwise.functions.cells import is_machine_name
from lotwise.operators import rules
from lotwise.operators.cleaning import (
    correct_generic_names,
    parse_numbers,
    uppercase_text,
)
from lotwise.operators.dimensions import extract_machine_references
from lotwise.operators.quality import constraint_violations, with_raw_cells
from lotwise.operators.rows import explode_findings, find_orphan_rows, union_all
from lotwise.schemas import (
    CALENDAR,
    DATE_COLUMNS,
    JOB_ORDERS,
    LINEAGE,
    MACHINE_COLUMNS,
    MACHINES,
    PRODUCTS,
    Table,
)

_JOB_ORDER_ATTRIBUTES = ("product_name", "dosage_form", "batch_size", "lot_number")


def _find_conflicts(table: Table, references: DataFrame) -> DataFrame:
    """Find keys with more than one distinct version in `references`, which holds the key and its attributes."""
    (key,) = table.key
    versions = references.groupBy(*references.columns).count()
    key_counts = versions.groupBy(col(key).alias("key_value")).agg(
        count("*").alias("versions"), F.sum("count").alias("mentions")
    )
    return key_counts.filter("versions > 1").select(
        lit(table.name).alias("table_name"), "*"
    )


def key_conflicts(sheet: DataFrame) -> DataFrame:
    """Find job orders with conflicting products, batch sizes or lots, and machines entered in multiple roles.

    A load silently keeps only the last version of each.
    """
    job_orders = parse_numbers(
        sheet.select("jo_number", *_JOB_ORDER_ATTRIBUTES).filter(
            "jo_number IS NOT NULL"
        )
    )
    machines = extract_machine_references(
        uppercase_text(sheet.select(*MACHINE_COLUMNS))
    )
    return _find_conflicts(JOB_ORDERS, job_orders).unionByName(
        _find_conflicts(MACHINES, machines)
    )


def _find_unknown_products(
    sheet: DataFrame, corrections: DataFrame, products: DataFrame
) -> DataFrame:
    unmatched = find_orphan_rows(
        correct_generic_names(sheet, corrections), products, PRODUCTS.key
    )
    return unmatched.selectExpr(
        *LINEAGE, "'product_name' AS column_name", "product_name AS cell_text"
    )


def _find_unknown_machines(sheet: DataFrame, machines: DataFrame) -> DataFrame:
    def build_reference(column: str) -> tuple[Column, Column]:
        details = f"'{column}' AS column_name, typed_{column} AS cell_text, {column} AS machine_name"
        return isnotnull(f"typed_{column}"), expr(f"struct({details})")

    normalized = uppercase_text(with_raw_cells(sheet, MACHINE_COLUMNS))
    references = explode_findings(
        normalized, LINEAGE, map(build_reference, MACHINE_COLUMNS)
    )
    return find_orphan_rows(references, machines, MACHINES.key).filter(
        is_machine_name(col("machine_name"))
    )


def unresolved_references(
    sheet: DataFrame, corrections: DataFrame, products: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return the raw product, machine and date cells that have no matching dimension row in the warehouse."""
    unmatched_by_dimension = {
        PRODUCTS.name: _find_unknown_products(sheet, corrections, products),
        MACHINES.name: _find_unknown_machines(sheet, machines),
        CALENDAR.name: constraint_violations(
            sheet.select(*LINEAGE, *DATE_COLUMNS), rules.CALENDAR_RANGE_RULES
        ),
    }
    return union_all(
        cells.selectExpr(
            *LINEAGE, "column_name", f"'{dimension}' AS dimension", "cell_text"
        )
        for dimension, cells in unmatched_by_dimension.items()
    )
