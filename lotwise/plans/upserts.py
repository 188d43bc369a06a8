"""Upserts for each warehouse table in a draft. Existing rows keep their ID and `created_at`, and are never deleted.

Products, machines and targets are fully rewritten. For the job order and fact tables, only files containing changed
rows are rewritten.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, expr, lit

from lotwise import plant
from lotwise.operators.clustering import cluster_by_range, sort_by_blending_date
from lotwise.operators.dedupe import keep_last
from lotwise.operators.dimensions import build_date_dimension, extract_products
from lotwise.operators.lookups import MAX_PUSHDOWN_KEYS, KeyLookup
from lotwise.operators.merge import (
    ACTIONS,
    INSERTED,
    LINEAGE_ONLY,
    UNCHANGED,
    UPDATED,
    merge_offered,
    merge_table,
    generate_surrogate_id,
)
from lotwise.operators.sieve import Sieve
from lotwise.operators.stages import unpivot_stages
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import run_concurrently
from lotwise.schemas import (
    CALENDAR,
    FACT,
    JOB_ORDERS,
    LINEAGE,
    MACHINES,
    PRODUCTS,
    Table,
)
from lotwise.sources.snapshots import FILE_COLUMN, Draft

JOB_ORDER_VALUES = ("batch_size", "lot_number", "product_id")
STAGE_VALUES = ("machine_id", "date_id", "actual_output_units", "yield_pct")
PROVENANCE = ("source_file", "yield_source", "is_overage")


class UpsertResult(NamedTuple):
    """The rows an upsert wrote to a table, and the number of incoming rows for each of the ACTIONS."""

    table: Table
    rows: DataFrame
    counts: dict[str, int]


def _with_created_at(draft: Draft, df: DataFrame) -> DataFrame:
    return df.withColumn("created_at", expr(f"TIMESTAMP_NTZ'{draft.started_at}'"))


def _observe_action_counts(merged_df: DataFrame, observation: Observation) -> DataFrame:
    """Count rows per action during the write, avoiding an extra Spark job."""
    return merged_df.observe(
        observation,
        *(expr(f"count_if(action = '{action}') AS {action}") for action in ACTIONS),
    )


def _assign_surrogate_ids(
    draft: Draft, table: Table, merged_df: DataFrame
) -> DataFrame:
    if table.id_column is None:
        return merged_df
    return merged_df.withColumn(
        table.id_column,
        coalesce(table.id_column, generate_surrogate_id(draft.highest_id(table))),
    )


def _read_candidate_rows(draft: Draft, table: Table, keys: DataFrame) -> DataFrame:
    """Read the table, pruned to rows that may match `keys`. A daily load scans little of it and needs no shuffle."""
    existing_df = draft.read(table, with_files=True)
    if not draft.folders(table):
        return existing_df
    lookup = KeyLookup(keys)
    return (
        lookup.rows_in(existing_df)
        if lookup.is_small
        else lookup.likely_in(existing_df)
    )


def rewrite(
    draft: Draft,
    table: Table,
    incoming_df: DataFrame,
    update: Sequence[str] = (),
    compare: Sequence[str] = (),
) -> UpsertResult:
    """Overwrite the whole table with the output of `merge_table`, including each row's `action`."""
    timestamped_df = (
        _with_created_at(draft, incoming_df)
        if "created_at" in table.schema.names
        else incoming_df
    )
    observation = Observation()
    merged_df = _observe_action_counts(
        merge_table(draft.read(table), timestamped_df, table.key, update, compare),
        observation,
    )
    written_df = draft.replace(table, _assign_surrogate_ids(draft, table, merged_df))
    return UpsertResult(table, written_df, observation.get)


def upsert_products(draft: Draft, records: DataFrame) -> UpsertResult:
    """Insert new products from `records`, whose generic names must already be corrected."""
    return rewrite(draft, PRODUCTS, extract_products(records))


def upsert_machines(
    draft: Draft, machines_df: DataFrame, keep_later: bool = False
) -> UpsertResult:
    """Upsert the output of `extract_machines`, inserting new machines as active.

    Existing machines have their type and stage updated, but retired machines are not reactivated.
    With `keep_later`, a machine whose type and stage came from a later file is left unchanged.
    """
    if keep_later:
        existing_df = draft.read(MACHINES).selectExpr(
            "machine_name AS name", "source_file AS decided_by"
        )
        machines_df = machines_df.join(
            existing_df,
            expr("machine_name = name AND decided_by > source_file"),
            "left_anti",
        )
    incoming_df = machines_df.withColumn("is_active", lit(True))
    return rewrite(
        draft,
        MACHINES,
        incoming_df,
        update=machines_df.columns,
        compare=["machine_type", "stage"],
    )


def upsert_calendar(draft: Draft) -> UpsertResult:
    """Insert missing dates into the date dimension, skipping the write if there are none."""
    missing_df = build_date_dimension(draft.spark).join(
        draft.read(CALENDAR), list(CALENDAR.key), "left_anti"
    )
    total_days = (plant.CALENDAR_END - plant.CALENDAR_START).days + 1
    missing_days = missing_df.count() if draft.folders(CALENDAR) else total_days
    counts = dict.fromkeys(ACTIONS, 0) | {
        INSERTED: missing_days,
        UNCHANGED: total_days - missing_days,
    }
    inserted_df = missing_df.withColumn("action", lit(INSERTED))
    return UpsertResult(
        CALENDAR,
        draft.append(CALENDAR, inserted_df) if missing_days else inserted_df.limit(0),
        counts,
    )


def get_latest_job_order_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each job order. For a bilayer batch, this keeps the later layer."""
    return keep_last(records, JOB_ORDERS.key)


def with_product_ids(draft: Draft, records: DataFrame) -> DataFrame:
    """Replace the product's three natural key columns with `product_id`. The product must exist in the draft."""
    return records.join(
        draft.read(PRODUCTS).drop("created_at"), list(PRODUCTS.key)
    ).drop(*PRODUCTS.key)


def materialize_numbered_entries(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize the entries (one per job order) with an `entry_number` used to derive their fact IDs."""
    return scratch.keep(entries.withColumn("entry_number", generate_surrogate_id(0)))


def _fact_rows(draft: Draft, entries: DataFrame) -> DataFrame:
    """Build five fact rows per numbered entry, with new IDs. Machines not in the draft get a null `machine_id`."""
    stage_runs_df = unpivot_stages(
        entries, ["entry_number", "jo_id", "product_id", "batch_size", "source_file"]
    )
    fact_id = expr(
        f"{draft.highest_id(FACT)} + entry_number * {len(plant.STAGES)} + stage_number"
    )
    return (
        _with_created_at(draft, stage_runs_df)
        .join(
            draft.read(MACHINES).select("machine_name", "machine_id"),
            "machine_name",
            "left",
        )
        .withColumns(
            {
                "fact_id": fact_id,
                "yield_pct": col("yield_pct").cast(FACT.schema["yield_pct"].dataType),
            }
        )
        .selectExpr(*FACT.schema.names)
    )


def update_fact(
    draft: Draft,
    entries: DataFrame,
    value_columns: Sequence[str],
    actions: Sequence[str],
) -> UpsertResult:
    """Update `value_columns` and provenance in the fact rows of existing job orders, inserting any missing stages.

    Only rows whose action is in `actions` are written, each with its `action` and `previous` row as an audit trail.
    """
    existing_df = _read_candidate_rows(draft, FACT, entries.select("jo_id"))
    observation = Observation()
    merged_df = merge_offered(
        existing_df,
        _fact_rows(draft, entries),
        FACT.key,
        [*value_columns, *PROVENANCE],
        value_columns,
    )
    written_df = draft.upsert(
        FACT,
        _observe_action_counts(merged_df, observation).filter(
            col("action").isin(*actions)
        ),
    )
    return UpsertResult(FACT, written_df, observation.get)


def _merge_job_orders(
    draft: Draft, records: DataFrame, scratch: Scratch, keep_later: bool
) -> DataFrame:
    """Return the latest record per job order with its `action` and, if it already exists, its ID and creation time.

    For large inputs, records whose job order number is new and not duplicated are inserted without a shuffle.
    """
    merge = partial(
        merge_offered,
        keys=JOB_ORDERS.key,
        update=[*JOB_ORDER_VALUES, *LINEAGE],
        compare=JOB_ORDER_VALUES,
    )
    incoming_df = with_product_ids(draft, records)
    keys_df = records.select("jo_number")
    existing_df = _read_candidate_rows(draft, JOB_ORDERS, keys_df)
    if len(keys_df.select(lit(1)).take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS:
        merged_df = merge(
            existing_df,
            _with_created_at(draft, get_latest_job_order_records(incoming_df)),
        )
    else:
        duplicate_filter = Sieve.of_repeats(
            keys_df.union(existing_df.select("jo_number")), scratch
        )
        new_df = merge(
            existing_df.limit(0),
            _with_created_at(draft, duplicate_filter.passed(incoming_df)),
        )
        compared_df = merge(
            duplicate_filter.caught(existing_df),
            _with_created_at(
                draft,
                get_latest_job_order_records(duplicate_filter.caught(incoming_df)),
            ),
        )
        merged_df = compared_df.unionByName(new_df)
    if keep_later:
        merged_df = merged_df.filter(
            "previous.source_file IS NULL OR source_file >= previous.source_file"
        )
    return merged_df.drop("previous")


def _job_order_writes(
    draft: Draft, merged_df: DataFrame, new_batch_count: int
) -> list[Callable[[], DataFrame]]:
    """Return two independent write tasks: append new job orders as new files, and rewrite the files of changed ones."""
    job_orders_df = merged_df.selectExpr(
        *JOB_ORDERS.schema.names, "action", FILE_COLUMN
    )
    new_df = cluster_by_range(
        job_orders_df.filter(col("action") == INSERTED).drop(FILE_COLUMN),
        JOB_ORDERS.cluster_by,
        new_batch_count,
    )
    changed_df = job_orders_df.filter(col("action").isin(UPDATED, LINEAGE_ONLY))
    return [
        lambda: draft.append(JOB_ORDERS, new_df),
        lambda: draft.upsert(JOB_ORDERS, changed_df),
    ]


def upsert_job_orders(
    draft: Draft, entries: DataFrame, scratch: Scratch
) -> UpsertResult:
    """Upsert batch size, lot number and product from one materialized entry per job order. Fact rows are unchanged.

    New job orders are assigned IDs in blending date order. Only new and changed rows are written.
    """
    incoming_df = _with_created_at(draft, with_product_ids(draft, entries))
    observation = Observation()
    existing_df = _read_candidate_rows(draft, JOB_ORDERS, entries.select("jo_number"))
    merged_df = merge_offered(
        existing_df, incoming_df, JOB_ORDERS.key, JOB_ORDER_VALUES
    ).drop("previous")
    job_orders_df = scratch.keep(
        _assign_surrogate_ids(
            draft,
            JOB_ORDERS,
            _observe_action_counts(sort_by_blending_date(merged_df), observation),
        )
    )
    new_df, changed_df = run_concurrently(
        draft.spark, _job_order_writes(draft, job_orders_df, observation.get[INSERTED])
    )
    return UpsertResult(JOB_ORDERS, new_df.unionByName(changed_df), observation.get)


def upsert_batches(
    draft: Draft, records: DataFrame, scratch: Scratch, keep_later: bool = False
) -> list[UpsertResult]:
    """Upsert each job order and its five fact rows from its latest record. Nulls overwrite existing values.

    With `keep_later`, job orders loaded from a later file are left unchanged. New job orders are assigned IDs in
    blending date order. Their fact rows cannot exist yet, so they are appended without a lookup.
    """
    observation = Observation()
    merged_df = _observe_action_counts(
        sort_by_blending_date(_merge_job_orders(draft, records, scratch, keep_later)),
        observation,
    )
    entries_df = materialize_numbered_entries(
        _assign_surrogate_ids(draft, JOB_ORDERS, merged_df), scratch
    )

    is_new = f"action = '{INSERTED}'"
    new_batch_count = observation.get[INSERTED]
    new_entries_df = cluster_by_range(
        entries_df.filter(is_new), FACT.cluster_by, new_batch_count * len(plant.STAGES)
    )
    value_columns = ["product_id", "batch_size", *STAGE_VALUES]
    update_actions = [UPDATED, LINEAGE_ONLY]
    new_facts_df, update_result, new_orders_df, changed_orders_df = run_concurrently(
        draft.spark,
        [
            lambda: draft.append(FACT, _fact_rows(draft, new_entries_df)),
            lambda: update_fact(
                draft,
                entries_df.filter(f"NOT {is_new}"),
                value_columns,
                [INSERTED, *update_actions],
            ),
            *_job_order_writes(draft, entries_df, new_batch_count),
        ],
    )
    inserted_fact_count = update_result.counts[INSERTED] + new_batch_count * len(
        plant.STAGES
    )
    written_facts_df = new_facts_df.unionByName(
        update_result.rows.drop("action", "previous")
    )
    return [
        UpsertResult(
            JOB_ORDERS, new_orders_df.unionByName(changed_orders_df), observation.get
        ),
        UpsertResult(
            FACT,
            written_facts_df,
            update_result.counts | {INSERTED: inserted_fact_count},
        ),
    ]
