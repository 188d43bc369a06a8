"""Builders for small test tables. All names and figures in them are synthetic."""

from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lotwise import plant, schemas
from lotwise.operators.cleaning import CleaningLists
from lotwise.operators.dimensions import build_date_dimension
from lotwise.plans.setup import STORED_TABLES
from lotwise.schemas import Table
from lotwise.star import Star

_FOLDER_TABLES = (
    *STORED_TABLES,
    schemas.BATCH_SHEET,
    schemas.BATCH_WORKBOOKS,
    schemas.GENERIC_CORRECTIONS,
    schemas.COATING_EXEMPTIONS,
    schemas.MACHINE_RETIREMENTS,
)

# A completed batch of uncoated tablets that passes every validation check.
VALID_CELLS = {
    "jo_number": "JO-1",
    "product_name": "ALPHAMINE TABLET",
    "generic_name": "ALPHAMINE",
    "dosage_form": "TABLET",
    "batch_size": "1000",
    "lot_number": "L1",
    "blender": "Drum 1",
    "compounding_date": "2026-01-05",
    "compounding_yield": "0.99",
    "compression_machine": "press a",
    "compression_date": "2026-01-08",
    "compression_units": "980",
    "compression_yield": "0.98",
}


def _to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Tables not provided are written empty."""
    for table in _FOLDER_TABLES:
        pq.write_table(
            _to_arrow(table, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_sheet_rows(*overrides: dict) -> list[dict]:
    """Build one sheet row per override of `VALID_CELLS`. By default, rows are numbered sequentially in a.xlsx."""
    return [
        {"source_file": "a.xlsx", "source_row": row_number} | VALID_CELLS | override
        for row_number, override in enumerate(overrides, 2)
    ]


def make_sheet_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Return the rows from `make_sheet_rows` as a DataFrame with the raw schema."""
    return make_df(spark, schemas.RAW_ROWS, make_sheet_rows(*overrides))


def make_cleaning_lists(
    spark: SparkSession, corrections: dict | None = None, exempt: Iterable = ()
) -> CleaningLists:
    """Build a `CleaningLists` from spelling corrections and coating-exempt product names."""
    correction_rows = (
        {"raw_name": raw, "corrected_name": corrected}
        for raw, corrected in (corrections or {}).items()
    )
    return CleaningLists(
        make_df(spark, schemas.GENERIC_CORRECTIONS, correction_rows),
        make_df(
            spark,
            schemas.COATING_EXEMPTIONS,
            ({"product_name": name} for name in exempt),
        ),
    )


def run(
    date_id: int | None = None,
    yield_pct: str | None = None,
    units: int | None = None,
    machine: str | None = None,
):
    """Build the record for one stage run of a `batch`."""
    stage_yield = None if yield_pct is None else Decimal(yield_pct)
    return {
        "date_id": date_id,
        "yield_pct": stage_yield,
        "actual_output_units": units,
        "machine": machine,
    }


def batch(
    generic: str = "ALPHAMINE", form: str = "TABLET", size: int = 1000, **runs: dict
) -> dict:
    """Build a job order spec. `runs` maps stage names to `run` records."""
    return {"product": (generic, form), "size": size, "runs": runs}


def make_star_tables(batches: Iterable[dict]) -> dict[str, list[dict]]:
    """Build consistent fact and dimension rows for the batches, with job order IDs starting at 1."""
    products = {}
    machines = {}
    job_orders = []
    facts = []
    for jo_id, batch_spec in enumerate(batches, 1):
        product_id = products.setdefault(batch_spec["product"], len(products) + 1)
        base_row = {
            "jo_id": jo_id,
            "product_id": product_id,
            "batch_size": batch_spec["size"],
        }
        job_orders.append(base_row | {"jo_number": f"JO-{jo_id}"})
        for stage in plant.STAGES:
            stage_run = batch_spec["runs"].get(stage, run())
            name = stage_run["machine"]
            machine_id, _ = (
                machines.setdefault(name, (len(machines) + 1, stage))
                if name
                else (None, None)
            )
            facts.append(
                base_row
                | stage_run
                | {"fact_id": len(facts) + 1, "stage": stage, "machine_id": machine_id}
            )
    machine_types = {role.stage: role.machine_type for role in schemas.MACHINE_ROLES}
    return {
        "dim_product": [
            {
                "product_id": key,
                "product_name": f"{generic} {form}",
                "generic_name": generic,
                "dosage_form": form,
            }
            for (generic, form), key in products.items()
        ],
        "dim_machine": [
            dict(
                machine_id=key,
                machine_name=name,
                machine_type=machine_types[stage],
                stage=stage,
                is_active=True,
            )
            for name, (key, stage) in machines.items()
        ],
        "dim_job_order": job_orders,
        "fact_batch_production": facts,
    }


def make_star(
    spark: SparkSession, batches: Iterable[dict] = (), **tables: list[dict]
) -> Star:
    """Build a star schema from the batches. Rows passed in `tables` replace that table's generated rows."""
    rows = make_star_tables(batches) | tables

    def read(table: Table) -> DataFrame:
        return (
            build_date_dimension(spark)
            if table is schemas.CALENDAR
            else make_df(spark, table, rows.get(table.name, []))
        )

    return Star(read)
