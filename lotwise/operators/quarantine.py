"""Quarantine individual invalid rows when rejecting the whole file would lose too much history."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, struct, when

from lotwise.operators import rules
from lotwise.operators.cleaning import (
    UPPER_CASE_MACHINES,
    CleaningLists,
    apply_row_level_cleaning,
    parse_sheet,
    compute_yield_means,
)
from lotwise.operators.dedupe import keep_last
from lotwise.operators.imputation import materialize_imputed_yields
from lotwise.operators.quality import filter_valid_rows
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_KEY, LINEAGE, RAW_ROWS, STATUS_COLUMNS


class QuarantineResult(NamedTuple):
    """Cleaned records ready to load, and the lineage, key and `reason` of each quarantined row."""

    records: DataFrame
    quarantine: DataFrame


def quarantine_invalid_records(
    sheet: DataFrame, lists: CleaningLists, scratch: Scratch
) -> QuarantineResult:
    """Clean and deduplicate all sheets as one input, quarantining invalid rows.

    Rows that lack a required field or violate a rule as entered are quarantined and excluded from the yield means.
    Each gets a unique deduplication key so that it cannot replace another row. After cleaning, records are also
    quarantined if a DONE stage still has no yield, or if a filled yield, uppercased machine name or corrected
    generic name violates a rule.
    """
    parsed = parse_sheet(sheet.selectExpr(*RAW_ROWS.schema.names), lists)
    flagged = parsed.withColumn(
        "reason",
        rules.describe_violations(rules.REQUIRED_FIELD_RULES + rules.SHEET_VALUE_RULES),
    )
    cleaned = apply_row_level_cleaning(flagged, lists).withColumn(
        "own_key", when(isnotnull("reason"), struct(*LINEAGE))
    )
    deduplicated = keep_last(
        cleaned.drop(*STATUS_COLUMNS), [*BATCH_KEY, "own_key"]
    ).drop("own_key")
    records = materialize_imputed_yields(
        deduplicated, compute_yield_means(filter_valid_rows(parsed)), scratch
    )

    cleaned_text_rules = [
        rule
        for rule in rules.SHEET_VALUE_RULES
        if rule.column in ("generic_name", *UPPER_CASE_MACHINES)
    ]
    post_cleaning_rules = (
        rules.YIELD_COMPLETENESS_RULES + rules.YIELD_RANGE_RULES + cleaned_text_rules
    )
    is_invalid = isnotnull("reason") | rules.violates_any(post_cleaning_rules)
    reason = coalesce("reason", rules.describe_violations(post_cleaning_rules)).alias(
        "reason"
    )
    quarantined = records.filter(is_invalid).select(*LINEAGE, *BATCH_KEY, reason)
    return QuarantineResult(records.filter(~is_invalid).drop("reason"), quarantined)
