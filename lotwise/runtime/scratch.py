"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lotwise.runtime.files import SharedPath

# Parquet v2 pages delta-encode ids, which takes a fraction of the space of plain encoding.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def _checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


class Scratch:
    """A fresh folder under `spark.checkpoint.dir`.

    Results kept here outlive the loss of any executor, and Spark knows their true size when it plans a join.
    The folder goes away at the end of a `with` block, or else when the application ends. With `packed`, results are
    compressed as tightly as the warehouse's tables.
    """

    def __init__(self, spark: SparkSession, packed: bool = False):
        self._spark = spark
        self._options = PARQUET_OPTIONS if packed else {}
        self._folder = SharedPath(spark, _checkpoint_root(spark)).new_subfolder(
            "lotwise"
        )
        self._folder.remove_at_exit()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path of `name` inside the scratch directory."""
        return f"{self._folder}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and truncate its lineage by writing it to Parquet and reading it back."""
        location = self.path(uuid.uuid4().hex)
        df.write.options(**self._options).parquet(location)
        return self._spark.read.schema(df.schema).parquet(location)
