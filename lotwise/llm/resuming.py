"""Durable checkpoints that let a long job resume across Spark applications."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotwise.runtime.files import SharedPath


def write_once(
    spark: SparkSession, location: str, origin: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result committed at `location`, computing and writing it only if no earlier call has committed one.

    Each attempt writes Parquet to its own folder, then commits by recording that folder in `finished.json`, so failed
    attempts are never read and nothing is overwritten. Raises `ValueError` if the result has a different `origin`.
    """
    manifest_path = SharedPath(spark, f"{location}/finished.json")
    if not manifest_path.exists():
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{location}/{attempt_dir}")
        manifest_path.publish_text(
            json.dumps({"origin": origin, "folder": attempt_dir})
        )
    manifest = json.loads(manifest_path.read_text())
    if manifest["origin"] != origin:
        raise ValueError(
            f"{location} was made from {manifest['origin']}, not from {origin}"
        )
    return spark.read.parquet(f"{location}/{manifest['folder']}")
