"""Impute missing yields for completed stages and record the source of each value."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, try_divide, when

from lotwise import plant
from lotwise.operators.rows import join_null_safe
from lotwise.plant import FINISHING_STAGES
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import run_concurrently

_IMPUTATION_KEYS = ("product_name", "batch_size")
NEEDS_IMPUTATION = " OR ".join(
    f"{stage}_source = '{plant.IMPUTED}'" for stage in FINISHING_STAGES
)
# Columns that must be retained to impute missing yields later.
IMPUTATION_COLUMNS = (
    *_IMPUTATION_KEYS,
    *(
        f"{stage}_{field}"
        for stage in FINISHING_STAGES
        for field in ("yield", "source")
    ),
)


def derive_yields(df: DataFrame) -> DataFrame:
    """Derive missing yields of DONE stages from their units and the batch size, and add `<stage>_source`.

    Yields that can't be derived are marked IMPUTED for later mean imputation.
    """
    columns = {}
    for stage in FINISHING_STAGES:
        is_missing = expr(f"{stage}_yield IS NULL AND {stage}_status = '{plant.DONE}'")
        derived_yield = try_divide(f"{stage}_units", "batch_size")
        fill_source = when(derived_yield.isNotNull(), plant.DERIVED).otherwise(
            plant.IMPUTED
        )
        columns[f"{stage}_yield"] = coalesce(
            f"{stage}_yield", when(is_missing, derived_yield)
        )
        columns[f"{stage}_source"] = when(is_missing, fill_source).otherwise(
            plant.RECORDED
        )
    return df.withColumns(columns)


def _fixed_point_sum_terms() -> dict[str, str]:
    """Return the per-row SQL expressions to sum for each group, keyed by output column.

    Each yield is split into two fixed-point parts, in units of 1e-6 and 1e-15. Sums of whole numbers are
    order-independent, so reloading a file imputes exactly the same yields.
    """
    terms = {"gaps": f"int({NEEDS_IMPUTATION})"}
    for stage in FINISHING_STAGES:
        scaled_yield = f"{stage}_yield * 1e6"
        terms[f"{stage}_coarse"] = f"rint({scaled_yield})"
        terms[f"{stage}_fine"] = f"rint(({scaled_yield} - rint({scaled_yield})) * 1e9)"
        terms[f"{stage}_count"] = f"int({stage}_yield IS NOT NULL)"
    return terms


def _compute_group_means(
    totals_df: DataFrame, keys: Sequence[str], struct_name: str
) -> DataFrame:
    """Compute a struct `struct_name` of per-stage mean yields for each `keys` group that needs imputation."""
    means_sql = ", ".join(
        f"try_divide({stage}_coarse + {stage}_fine / 1e9, {stage}_count * 1e6) AS {stage}"
        for stage in FINISHING_STAGES
    )
    grouped_df = totals_df.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in _fixed_point_sum_terms())
    )
    return grouped_df.filter("gaps > 0").selectExpr(
        *keys, f"struct({means_sql}) AS {struct_name}"
    )


def compute_fallback_means(
    derived_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `<stage>_mean` for each product and batch size that needs imputation.

    Uses the first available mean: by product and size, by product, then overall, each scoped to the `partition_by`
    columns. A level is skipped if its product or size key is null. Rows are aggregated once and the coarser means
    are rolled up from those totals, so a product's rows are never shuffled into a single task.
    """
    size_keys = [*partition_by, *_IMPUTATION_KEYS]
    product_keys = size_keys[:-1]
    totals_df = derived_df.groupBy(*size_keys).agg(
        *(
            expr(f"sum({term}) AS {name}")
            for name, term in _fixed_point_sum_terms().items()
        )
    )
    size_means_df = _compute_group_means(totals_df, size_keys, "of_size")
    product_means_df = _compute_group_means(totals_df, product_keys, "of_product")
    overall_means_df = _compute_group_means(totals_df, partition_by, "of_all")
    means_df = join_null_safe(size_means_df, product_means_df, product_keys, "left")
    means_df = (
        join_null_safe(means_df, overall_means_df, partition_by, "left")
        if partition_by
        else means_df.withColumn("of_all", overall_means_df.scalar())
    )

    def coalesce_means(stage: str) -> Column:
        size_mean = f"if(product_name IS NOT NULL AND batch_size IS NOT NULL, of_size.{stage}, NULL)"
        product_mean = f"if(product_name IS NOT NULL, of_product.{stage}, NULL)"
        return expr(
            f"coalesce({size_mean}, {product_mean}, of_all.{stage}) AS {stage}_mean"
        )

    return means_df.select(*size_keys, *map(coalesce_means, FINISHING_STAGES))


def impute_yields(
    derived_df: DataFrame, means_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Fill yields marked IMPUTED by `derive_yields` from `compute_fallback_means`. They stay null if no mean exists."""
    imputed_columns = {
        f"{stage}_yield": expr(
            f"if({stage}_source = '{plant.IMPUTED}', {stage}_mean, {stage}_yield)"
        )
        for stage in FINISHING_STAGES
    }
    joined_df = join_null_safe(
        derived_df, means_df, [*partition_by, *_IMPUTATION_KEYS], "left"
    )
    return joined_df.withColumns(imputed_columns).drop(
        *(f"{stage}_mean" for stage in FINISHING_STAGES)
    )


def materialize_imputed_yields(
    derived_df: DataFrame,
    means_df: DataFrame,
    scratch: Scratch,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `impute_yields` and materialize the rows for reuse by multiple downstream jobs.

    Per-file means grow with the data, so they can't always be broadcast. The rows and the means are materialized
    concurrently, and only the few rows that need imputation are joined.
    """
    materialized_df, materialized_means_df = run_concurrently(
        derived_df.sparkSession,
        (partial(scratch.keep, df) for df in (derived_df, means_df)),
    )
    imputed_df = scratch.keep(
        impute_yields(
            materialized_df.filter(NEEDS_IMPUTATION),
            materialized_means_df,
            partition_by,
        )
    )
    return materialized_df.filter(f"NOT ({NEEDS_IMPUTATION})").unionByName(imputed_df)
