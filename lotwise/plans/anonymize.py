"""Publish an anonymized copy of the warehouse for external analysts, with products and job orders masked."""

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from lotwise.functions.aliases import alias_of
from lotwise.operators.audit import audit_constraints
from lotwise.operators.dimensions import build_date_dimension
from lotwise.operators.rows import union_all
from lotwise.plans.refresh import require_no_failures
from lotwise.runtime.files import SharedPath
from lotwise.runtime.session import default_settings, run_concurrently
from lotwise.schemas import CALENDAR, JOB_ORDERS, LINEAGE, PRODUCTS, STAR_TABLES, Table
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.warehouse import open_star
from lotwise.star import Star


class MaskingRule(NamedTuple):
    """The column to mask, the alias column that replaces it, and the prefix of the alias values."""

    original: str
    alias: str
    prefix: str


MASKING_RULES = {
    PRODUCTS: MaskingRule("product_name", "product_alias", "PRODUCT-"),
    JOB_ORDERS: MaskingRule("jo_number", "jo_alias", "BATCH-"),
}
# These columns could be used to trace a row back to its raw record.
EXCLUDED_COLUMNS = ("lot_number", *LINEAGE)
# The secret is embedded in queries as two 64-byte literals. Redact them from the query plans that Spark logs.
_REDACTION_CONF = {"spark.sql.redaction.string.regex": "[0-9A-F]{128}"}


def _anonymize_table(
    table: Table, rows: DataFrame, secret: bytes
) -> tuple[Table, DataFrame]:
    """Return the anonymized table definition and rows."""
    rows = rows.drop(*EXCLUDED_COLUMNS)
    if table in MASKING_RULES:
        original, alias, prefix = MASKING_RULES[table]
        rows = rows.withColumn(
            original, alias_of(col(original), prefix, secret)
        ).withColumnRenamed(original, alias)
        table = replace(
            table,
            key=tuple(alias if name == original else name for name in table.key),
            found_by=None,
        )
    return replace(table, schema=rows.schema), rows


def _count_alias_collisions(
    rows: DataFrame, rule: MaskingRule, secret: bytes
) -> DataFrame:
    """Return one audit row counting aliases that are null, map to multiple originals, or equal an original value."""
    original = col(rule.original)
    alias_struct = struct(
        alias_of(original, rule.prefix, secret).alias("value"),
        original.alias("stands_for"),
    )
    original_struct = struct(
        original.alias("value"), lit(None).cast("string").alias("stands_for")
    )
    is_collision = "value IS NULL OR min(stands_for) < max(stands_for) OR count(stands_for) BETWEEN 1 AND count(*) - 1"
    values_df = (
        rows.select(inline(array(alias_struct, original_struct)))
        .groupBy("value")
        .agg(expr(f"{is_collision} AS clashes"))
    )
    return values_df.selectExpr(
        f"'{rule.alias}: unambiguous' AS check_name", "count_if(clashes) AS failures"
    )


def _require_separate_destination(location: str, copy: Snapshot) -> None:
    source_root, copy_root = (
        f"{SharedPath(copy.spark, path)}/" for path in (location, copy.root)
    )
    if source_root.startswith(copy_root) or copy_root.startswith(source_root):
        raise ValueError(
            f"the copy must lie apart from the warehouse, not at {copy.root}"
        )
    sensitive_columns = {
        *EXCLUDED_COLUMNS,
        *(rule.original for rule in MASKING_RULES.values()),
    }
    if any(
        sensitive_columns.intersection(copy.table(name).schema.names)
        for name in copy.table_names()
    ):
        raise ValueError(f"{copy.root} holds tables that are not anonymized")


def publish_anonymized(
    spark: SparkSession, location: str, destination: str, secret: bytes
) -> Snapshot:
    """Copy a full snapshot of the star schema, replacing product names and job order numbers with aliases.

    Lot numbers and lineage are dropped. IDs, generics, machines and all measures are preserved, so reports give the
    same results on the copy. Aliases are stable across runs that use the same secret. The tables are published
    atomically, and only if all key and foreign key checks pass and no alias is ambiguous; otherwise IntegrityError
    is raised.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    source_star = open_star(spark, location)
    copy = Snapshot.open(spark, destination)
    _require_separate_destination(location, copy)
    star = Star(
        lambda table: (
            build_date_dimension(spark)
            if table is CALENDAR
            else source_star.read(table)
        )
    )
    draft = copy.begin()
    collision_audits = (
        _count_alias_collisions(star.read(table), rule, secret)
        for table, rule in MASKING_RULES.items()
    )
    writes = (
        partial(draft.replace, *_anonymize_table(table, star.read(table), secret))
        for table in STAR_TABLES
    )
    with default_settings(spark, _REDACTION_CONF):
        require_no_failures(
            union_all([audit_constraints(star, value_rules={}), *collision_audits])
        )
        run_concurrently(spark, writes)
    return draft.commit()
