"""Read batch records in any format that plants deliver, tracking the status of every delivered file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from lotwise.runtime.files import SharedPath
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import DECODED_ROWS, FILE_STATUSES, RAW_ROWS, SHEET_HEADERS
from lotwise.sources.decoding import CSV, PARQUET, WORKBOOK, decode_files
from lotwise.sources.folders import list_files
from lotwise.sources.tables import read_table, table_path

# Maps each inbox format to its required file format. With "any", the format is detected from each file's content.
INBOX_FORMATS = {"any": None, "xlsx": WORKBOOK, "csv": CSV, "parquet": PARQUET}
# A single Parquet table of RAW_ROWS that Spark scans in place. It is trusted, so there is no per-file validation.
TABLE = "table"
SOURCE_FORMATS = (*INBOX_FORMATS, TABLE)

READ = "read"
REFUSED = "refused"


class Delivery(NamedTuple):
    """Raw sheet rows and, for inbox sources, the FILE_STATUSES of all delivered `files`."""

    rows: DataFrame
    files: DataFrame | None = None

    @property
    def unreadable(self) -> DataFrame | None:
        """The `source_file` and `reason` of each rejected file."""
        if self.files is None:
            return None
        return self.files.filter(col("status") == REFUSED).selectExpr(
            "file_name AS source_file", "reason"
        )

    def with_unreadable(self, report_df: DataFrame) -> DataFrame:
        """Append one row per unreadable file to a report that has `source_file` and `reason` columns."""
        return (
            report_df
            if self.files is None
            else report_df.unionByName(self.unreadable, allowMissingColumns=True)
        )


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Filter DECODED_ROWS to data rows and select the RAW_ROWS columns."""
    return decoded_df.filter("source_row IS NOT NULL").selectExpr(
        *RAW_ROWS.schema.names
    )


def reconcile(files_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Reconcile a file listing with its materialized decoded rows and return FILE_STATUSES.

    Files missing from `decoded_df` are rejected. `filled_cells` counts the cells that are neither null nor empty.
    """
    filled_cells_expr = " + ".join(
        f"if({column} <> '', 1, 0)" for column in SHEET_HEADERS
    )
    # max() on strings requires a sort-based aggregation, so pre-aggregate the rows into counts, which need no sort.
    counts_df = decoded_df.groupBy("delivered_file", "file_format", "problem").agg(
        count("source_row").alias("row_count"),
        expr(f"sum({filled_cells_expr}) AS filled_cells"),
    )
    file_stats_df = counts_df.groupBy("delivered_file").agg(
        F.max("file_format").alias("file_format"),
        F.sum("row_count").alias("row_count"),
        F.sum("filled_cells").alias("filled_cells"),
        F.max("problem").alias("problem"),
    )
    reason_expr = "if(delivered_file IS NULL, 'listed but not read', 'unreadable ' || file_format || ': ' || problem)"
    return (
        files_df.join(file_stats_df, expr("source_file = delivered_file"), "left")
        .withColumns({"file_name": col("source_file"), "reason": expr(reason_expr)})
        .withColumn("status", when(isnull("reason"), READ).otherwise(REFUSED))
        .fillna(0, ["row_count", "filled_cells"])
        .selectExpr(*FILE_STATUSES.schema.names)
    )


def decode_delivery(
    files_df: DataFrame, source_format: str, scratch: Scratch
) -> Delivery:
    """Decode the files in a materialized listing, storing the result so that each file is decoded only once."""
    decoded_df = scratch.keep(
        decode_files(files_df, scratch, INBOX_FORMATS[source_format])
    )
    return Delivery(sheet_rows(decoded_df), reconcile(files_df, decoded_df))


def read_delivery(
    spark: SparkSession, source: str, source_format: str, scratch: Scratch
) -> Delivery:
    """Read batch records from a source in one of the SOURCE_FORMATS, or from the output of `ingest_inbox`.

    Raises FileNotFoundError if `source` does not exist.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"source_format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )
    SharedPath(spark, source).require("batch records")
    if source_format == TABLE:
        return Delivery(spark.read.schema(RAW_ROWS.schema).parquet(source))
    if SharedPath(spark, table_path(source, FILE_STATUSES)).exists():
        return Delivery(
            sheet_rows(read_table(spark, source, DECODED_ROWS)),
            read_table(spark, source, FILE_STATUSES),
        )
    return decode_delivery(list_files(spark, source, scratch), source_format, scratch)
