"""Open the star-schema warehouse for reports, loads and ad-hoc SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.dimensions import build_date_dimension
from lotwise.operators.totals import RUN_TOTALS
from lotwise.schemas import CALENDAR, FACT, STAR_TABLES, Table
from lotwise.sources.buckets import bucketed_star
from lotwise.sources.snapshots import Snapshot
from lotwise.sources.tables import read_table
from lotwise.star import Star
from lotwise.summed_star import SummedStar


def open_warehouse(spark: SparkSession, location: str) -> Snapshot:
    """Open the latest warehouse snapshot. Raises FileNotFoundError if there is no warehouse at `location`."""
    snapshot = Snapshot.open(spark, location)
    if FACT.name not in snapshot.table_names():
        raise FileNotFoundError(f"warehouse not found at {location}")
    return snapshot


def star_at(snapshot: Snapshot) -> Star:
    """Return a snapshot's star schema, with its pre-aggregated totals and bucketed copy where available."""
    star_cls = SummedStar if RUN_TOTALS.name in snapshot.table_names() else Star
    return star_cls(snapshot.read, by_batch=bucketed_star(snapshot))


def _read_plain_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return (
        build_date_dimension(spark)
        if table is CALENDAR
        else read_table(spark, folder, table)
    )


def open_star(spark: SparkSession, location: str) -> Star:
    """Open the star schema in a warehouse or in a folder of plain `<table>.parquet` tables.

    A plain folder does not need to store the date dimension, which is generated.
    """
    snapshot = Snapshot.open(spark, location)
    return (
        star_at(snapshot)
        if snapshot.version
        else Star(partial(_read_plain_table, spark, location))
    )


def run_sql(spark: SparkSession, location: str, query: str) -> DataFrame:
    """Run a SQL query against one warehouse snapshot, registering its six tables as temp views of the same names."""
    snapshot = Snapshot.open(spark, location)
    for table in STAR_TABLES:
        df = (
            snapshot.read(snapshot.table(table.name))
            if snapshot.version
            else _read_plain_table(spark, location, table)
        )
        df.createOrReplaceTempView(table.name)
    return spark.sql(query)
