"""Optional display labels for charting reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, initcap, translate


def with_short_names(report: DataFrame, short_names: Mapping[str, str]) -> DataFrame:
    """Add `generic_name_short` from the `short_names` mapping, falling back to the full generic name."""
    labeled = report.withColumn("generic_name_short", col("generic_name"))
    return labeled.replace(dict(short_names), subset=["generic_name_short"])


def with_stage_labels(report: DataFrame) -> DataFrame:
    """Add `stage_label`, such as 'Dry Blending' for the stage dry_blending."""
    return report.withColumn("stage_label", initcap(translate("stage", "_", " ")))


def with_captions(report: DataFrame, short_names: Mapping[str, str]) -> DataFrame:
    """Add display labels for the `generic_name` and `stage` columns, where present."""
    labeled = (
        with_short_names(report, short_names)
        if "generic_name" in report.columns
        else report
    )
    return with_stage_labels(labeled) if "stage" in report.columns else labeled
