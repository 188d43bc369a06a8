"""Pre-load validation: a file is rejected if any of its records fails a check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    nullif,
    struct,
    when,
)

from lotwise.operators import rules
from lotwise.operators.cleaning import (
    CleaningLists,
    apply_row_level_cleaning,
    parse_sheet,
    compute_yield_means,
)
from lotwise.operators.dedupe import keep_last_with_hash_prefilter
from lotwise.operators.imputation import IMPUTATION_COLUMNS, materialize_imputed_yields
from lotwise.operators.rows import explode_findings
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import BATCH_KEY, LINEAGE, STATUS_COLUMNS

CHECKS = ("missing_required", "done_without_yield", "breaking_rules")
DUPLICATE = "duplicate"

_FILE_KEYS = ["source_file"]


def check_records(
    sheet: DataFrame, lists: CleaningLists, scratch: Scratch, with_values: bool = True
) -> DataFrame:
    """Clean and deduplicate each file independently, adding a column per check with the failure messages or null.

    All files are processed in one job, and no file has to fit in a single task. `copies` is the record's row count
    before deduplication. If `with_values` is false, columns needed only for loading are pruned before the shuffle.
    Parsing is the most expensive step, so its output is materialized for later passes.
    """
    parsed_df = scratch.keep(parse_sheet(sheet, lists))
    cleaned_df = (
        apply_row_level_cleaning(parsed_df, lists)
        .drop(*STATUS_COLUMNS)
        .withColumns(_pre_imputation_checks())
    )
    if not with_values:
        cleaned_df = cleaned_df.select(
            *LINEAGE,
            "jo_number",
            *IMPUTATION_COLUMNS,
            "missing_required",
            "breaking_rules",
        )
    deduped_df = keep_last_with_hash_prefilter(
        cleaned_df, [*BATCH_KEY, *_FILE_KEYS], scratch, count_as="copies"
    )
    return materialize_imputed_yields(
        deduped_df, compute_yield_means(parsed_df, _FILE_KEYS), scratch, _FILE_KEYS
    ).withColumns(_post_imputation_checks())


def _pre_imputation_checks() -> dict[str, Column]:
    pre_imputation_rules = [
        rule for rule in rules.SHEET_VALUE_RULES if rule not in rules.YIELD_RANGE_RULES
    ]
    return {
        "missing_required": rules.describe_violations(rules.REQUIRED_FIELD_RULES),
        "breaking_rules": rules.describe_violations(pre_imputation_rules),
    }


def _post_imputation_checks() -> dict[str, Column]:
    violations = concat_ws(
        "; ", "breaking_rules", rules.describe_violations(rules.YIELD_RANGE_RULES)
    )
    return {
        "done_without_yield": rules.describe_violations(rules.YIELD_COMPLETENESS_RULES),
        "breaking_rules": nullif(violations, lit("")),
    }


def file_verdicts(checked_df: DataFrame) -> DataFrame:
    """Summarize each file: rows read and kept, failed records per check, a `passed` flag and any failure `reason`."""
    counts_df = checked_df.groupBy("source_file").agg(
        F.sum("copies").alias("rows_read"),
        count("*").alias("rows_kept"),
        *(count(check).alias(check) for check in CHECKS),
    )
    reason = concat_ws(
        "; ", *(expr(f"'{check}: ' || nullif({check}, 0)") for check in CHECKS)
    )
    return counts_df.withColumns(
        {"passed": reason == "", "reason": nullif(reason, lit(""))}
    )


def findings(checked_df: DataFrame) -> DataFrame:
    """Return one row per record and failed check, with its `detail`. Duplicates are reported but don't fail validation."""

    def build_finding(check: str, detail: Column) -> tuple[Column, Column]:
        return detail.isNotNull(), struct(
            lit(check).alias("check_name"), detail.alias("detail")
        )

    duplicate_detail = when(
        col("copies") > 1, format_string("last of %d entries", "copies")
    )
    finding_exprs = [
        *(build_finding(check, col(check)) for check in CHECKS),
        build_finding(DUPLICATE, duplicate_detail),
    ]
    return explode_findings(checked_df, [*LINEAGE, *BATCH_KEY], finding_exprs)


def filter_accepted_records(
    checked_df: DataFrame, file_summary_df: DataFrame
) -> DataFrame:
    """Return the records from files that passed validation."""
    rejected_files_df = file_summary_df.filter("NOT passed").select("source_file")
    return checked_df.drop(*CHECKS, "copies").join(
        rejected_files_df, "source_file", "left_anti"
    )
