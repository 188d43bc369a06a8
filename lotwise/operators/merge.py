"""Set-based upserts and surrogate id generation.

Both merge functions upsert source rows (`offered`) into a target table (`stored`). Unmatched source rows are inserted,
with nulls for columns missing from the source. Matched rows have only their `update` columns overwritten, even with
nulls; with no `update` columns the merge is insert-only. A row counts as updated if any `compare` column differs
(`compare` defaults to `update`). The remaining `update` columns hold lineage, and lineage-only changes are counted
separately. Rows are never deleted, and source-only columns are passed through. The source must have at most one row
per key; see `keep_last`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
LINEAGE_ONLY = "lineage_only"
ACTIONS = (INSERTED, UPDATED, UNCHANGED, LINEAGE_ONLY)


def _merge(
    stored: DataFrame,
    offered: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    compare: Sequence[str],
    how: str,
) -> DataFrame:
    target_columns = stored.columns
    source_columns = offered.columns

    def merged_column_sql(name: str) -> str:
        if name in keys or name not in target_columns:
            return name
        if name not in source_columns:
            return f"previous.{name}"
        use_source = "is_offered" if name in update else "previous IS NULL"
        return f"if({use_source}, {name}, previous.{name}) AS {name}"

    def unchanged_sql(columns: Sequence[str]) -> str:
        return " AND ".join(f"{name} <=> previous.{name}" for name in columns) or "true"

    matched_action = f"if({unchanged_sql(compare)}, if({unchanged_sql(update)}, '{UNCHANGED}', '{LINEAGE_ONLY}'), '{UPDATED}')"
    action = f"CASE WHEN previous IS NULL THEN '{INSERTED}' WHEN is_offered THEN {matched_action} END AS action"
    previous = stored.selectExpr(*keys, "struct(*) AS previous")
    joined = offered.withColumn("is_offered", lit(True)).join(previous, list(keys), how)
    return joined.selectExpr(
        *map(merged_column_sql, dict.fromkeys(target_columns + source_columns)),
        action,
        "previous",
    )


def merge_table(
    stored: DataFrame,
    offered: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> DataFrame:
    """Return the full table after an upsert, with each row's `action` (null for keys absent from the source)."""
    return _merge(stored, offered, keys, update, compare or update, "full").drop(
        "previous"
    )


def merge_offered(
    stored: DataFrame,
    offered: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    compare: Sequence[str] = (),
) -> DataFrame:
    """Return the upsert result for source keys only, with each row's `action` and `previous` target row."""
    return _merge(stored, offered, keys, update, compare or update, "left")


def generate_surrogate_id(max_id: int) -> Column:
    """Generate a unique id above `max_id` for each row, without a shuffle or the collision risk of a hash.

    Each task assigns ids from its own range. Use this only as the last step before a write: a retried task
    then replaces its entire output, so ids stay unique even if executors are lost.
    """
    return monotonically_increasing_id() + (max_id + 1)
