"""Tests for statistics, matching and forecasts against brute-force results or holdout data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, when

from lotwise.analytics import control, formulations, spellings
from lotwise.forecasting import demand, lead_time, low_yield
from lotwise.forecasting.evaluation import area_under_roc
from lotwise.operators.components import connected_components
from lotwise.operators.trailing import filter_by_trailing_sums, with_slices
from lotwise.queries import analytics
from lotwise.queries.statements import build_statement
from lotwise.runtime.scratch import Scratch
from lotwise.schemas import FACT
from lotwise.sources.warehouse import open_star
from lotwise.star import Star
from tests.support.compare import assert_same_rows, connect, collect_rows
from tests.support.tables import (
    batch,
    make_cleaning_lists,
    run,
    make_sheet_df,
    make_star,
)


def query_runs(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against `joined`, the fact table joined to the product and machine dimensions."""
    connection = connect(folder)
    return connection.sql(build_statement("runs")).query("joined", query).fetchall()


def skewed_runs(spark) -> DataFrame:
    """Generate skewed runs: a third belong to one series, and half fall on one day."""
    return spark.range(2000).selectExpr(
        "id * 1000 - 5000 AS jo_id",
        "20250301 + if(id % 2 = 0, 7, pmod(hash(id, 2), 20)) AS date_id",
        "if(id % 3 = 0, 0, hash(id) % 20) AS series",
        "hash(id, 1) % 9 AS value",
    )


@pytest.mark.parametrize("slices", [1, 7, 300])
def test_trailing_sums_match_plain_window_for_any_slice_count(spark, slices):
    runs_df = skewed_runs(spark)
    condition = col("total") % 2 == 0
    window = (
        Window.partitionBy("series").orderBy("date_id", "jo_id").rowsBetween(-5, -1)
    )
    expected_df = runs_df.withColumn(
        "total", when(F.count("*").over(window) == 5, F.sum("value").over(window))
    )
    actual_df = filter_by_trailing_sums(
        runs_df, ["series"], {"total": col("value")}, 5, condition, slices
    )
    assert_same_rows(actual_df, collect_rows(expected_df.filter(condition)))


def test_slices_are_balanced_despite_date_skew(spark):
    sizes = collect_rows(
        with_slices(skewed_runs(spark), 10).groupBy("slice").count(), "count"
    )
    assert [size for (size,) in sizes] == pytest.approx([200] * 10, rel=0.1)


def test_any_deviation_after_twenty_equal_yields_triggers_control_signal(spark):
    yields = ["0.97"] * 21 + ["0.9701"] + ["0.97"] * 19 + ["0.5"]
    star = make_star(
        spark, [batch(coating=run(20250301, yield_pct)) for yield_pct in yields]
    )
    signals_df = control.yield_control_signals(star.fact).select(
        "yield_pct", "direction"
    )
    assert_same_rows(
        signals_df, [(Decimal("0.9701"), "high"), (Decimal("0.5000"), "low")]
    )


def test_trimming_iterates_until_no_outliers_remain(spark):
    star = make_star(
        spark,
        [
            batch(coating=run(None, yield_pct))
            for yield_pct in ["0.97"] * 20 + ["0.969", "0.9", "0"]
        ],
    )
    assert collect_rows(control.trimmed_control_limits(star.fact)) == [
        (1, "coating", 23, 20, 0.97, 0.97, 0.97)
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = Random(1).sample(range(10_000), 400)
    chain, star = nodes[:200], nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (-1, -2),
        (-2, -1),
        (-3, -3),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), Scratch(spark)
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_same_rows(
        members_df.select("nodes"), [(sorted(chain),), (sorted(star),), ([-2, -1],)]
    )


def test_spelling_clustering_does_not_truncate_long_names(spark):
    # Synthetic names with deliberate typos.
    long_name = "".join(Random(2).choices("ABCDEFGH", k=3000))
    one_edit_apart = [long_name, long_name, long_name + "X", "Z" + long_name[1:] + "X"]
    names = [*one_edit_apart, long_name + "YY", "(as)", "+"]
    clusters_df = spellings.cluster_generic_spellings(
        make_sheet_df(spark, *({"generic_name": name} for name in names))
    )
    expected = {name: long_name if name in one_edit_apart else name for name in names}
    assert dict(collect_rows(clusters_df, "generic_name", "suggested_name")) == expected


def test_suggests_nearest_stored_generic_over_more_frequent_salt_in_cluster(spark):
    # Synthetic names with deliberate typos. A chain of single edits connects the two salts.
    chain = [
        "ZINC LACETATE",
        "Zinc (as lactate)",
        "ZINC LACTAT",
        "ZINC LACTA",
        "ZINC ACETATES",
    ]
    raw_names = [*["ZINC ACETATE"] * 5, *chain, "ZINC ACETATF", "IRON", None]
    products_df = make_star(
        spark, map(batch, ["ZINC ACETATE", "ZINC LACTATE", "COPPER"])
    ).products
    corrections_df = make_cleaning_lists(
        spark, {"ZINC ACETATF": "ZINC ACETATE"}
    ).corrections
    assert_same_rows(
        spellings.suggest_corrections(
            make_sheet_df(spark, *({"generic_name": name} for name in raw_names)),
            corrections_df,
            products_df,
        ),
        [
            ("ZINC LACETATE", "ZINC ACETATE", 1, 2, 1, True),
            ("Zinc (as lactate)", "ZINC LACTATE", 1, 2, 0, False),
            ("ZINC LACTAT", "ZINC LACTATE", 1, 2, 1, False),
            ("ZINC LACTA", "ZINC LACTATE", 1, 2, 2, False),
            ("ZINC ACETATES", "ZINC ACETATE", 1, 2, 1, False),
        ],
    )


@pytest.mark.parametrize("folder", ["awkward_folder", "small_folder"])
def test_machine_effects_match_dense_ridge_regression(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    query = """
        SELECT stage, list(machine_name), list(product_id), list(points / 100) FROM joined
        WHERE machine_id IS NOT NULL AND points IS NOT NULL GROUP BY stage
    """
    for stage, machines, products, yields in query_runs(folder, query):
        names, yields = sorted(set(machines)), np.array(yields)
        machine_one_hot = np.array(
            [[machine == name for name in names] for machine in machines], float
        )
        design_matrix = np.hstack(
            [machine_one_hot, np.equal.outer(products, np.unique(products))]
        )
        regularized_gram = design_matrix.T @ design_matrix + 5 * np.eye(
            design_matrix.shape[1]
        )
        coefficients = np.linalg.solve(
            regularized_gram, design_matrix.T @ (yields - yields.mean())
        )
        adjusted = (
            yields.mean()
            + coefficients[: len(names)]
            - (machine_one_hot @ coefficients[: len(names)]).mean()
        )
        for name, mask, value in zip(
            names, machine_one_hot.T.astype(bool), adjusted.tolist()
        ):
            expected.append(
                (stage, name, int(mask.sum()), float(yields[mask].mean()), value)
            )
    assert_same_rows(analytics.machine_product_yield_effects(spark, folder), expected)


@pytest.mark.parametrize("folder", ["awkward_folder", "large_folder"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = "SELECT stage, dosage_form, list(points / 10000) FROM joined WHERE points IS NOT NULL GROUP BY ALL"
    groups = {
        (stage, form): sorted(values)
        for stage, form, values in query_runs(folder, query)
    }
    for stage, form, count, *estimates in collect_rows(
        analytics.approx_yield_percentiles(spark, folder)
    ):
        values = groups.pop((stage, form))
        estimates_with_bounds = [values[0], *estimates, values[-1]]
        assert count == len(values) and estimates_with_bounds == sorted(
            estimates_with_bounds
        )
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            assert bisect_left(values, estimate) <= count * (quantile + 0.002) + 1
            assert bisect_right(values, estimate) >= count * (quantile - 0.002) - 1
    assert not groups


@pytest.mark.parametrize("folder", ["awkward_folder", "large_folder"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = """
        SELECT period, count(*), count(DISTINCT jo_id), count(DISTINCT product_id)
        FROM joined,
            unnest([strftime(day, '%Y-%m'), year(day) || '-Q' || quarter(day), year(day) || '', 'all']) AS p (period)
        WHERE day IS NOT NULL GROUP BY period
    """
    exact_counts = {period: counts for period, *counts in query_runs(folder, query)}
    for _, period, stage_runs, *estimates in collect_rows(
        analytics.approx_distinct_job_orders(spark, folder)
    ):
        row_count, *counts = exact_counts.pop(period)
        assert stage_runs == row_count and estimates == pytest.approx(
            counts, rel=0.05, abs=2
        )
    assert not exact_counts


def test_generic_names_match_only_for_equivalent_formulations(spark):
    sizes = {
        "ZINC (AS OXIDE) + ALPHAMINE HCL": 50,
        "Alphamine hydrochloride and zinc oxide (micronised)": 20,
        "ZINC SULFATE + ALPHAMINE HCL": 10,
        "ZINC HCL + ALPHAMINE OXIDE": 10,
        "ZINC OXIDE": 4,
        "VITAMIN B1": 3,
        "VITAMIN B6": 3,
    }
    canonical_name, variant_name = list(sizes)[:2]
    star = make_star(
        spark,
        [
            batch(name, size=size, dry_blending=run(20250301))
            for name, size in sizes.items()
        ],
    )
    assert collect_rows(formulations.match_equivalent_generics(star)) == [
        (variant_name, canonical_name, 2, 1, 20, 20.0, 70, 70.0),
        (canonical_name, canonical_name, 2, 1, 50, 50.0, 70, 70.0),
    ]
    assert collect_rows(formulations.formulation_pareto(star, n=1)) == [
        (canonical_name, 2, 70, 70.0, 70.0, 1)
    ]


def test_ingredient_demand_attributes_full_batch_to_each_ingredient(spark):
    sizes = {
        "Zinc (as oxide)": 10,
        "ZINC OXIDE + zinc oxide": 20,
        "ZINC OXIDE + ALPHAMINE HCL": 30,
        "+": 40,
    }
    batches = [
        batch(name, size=size, dry_blending=run(20250331))
        for name, size in sizes.items()
    ]
    batches += [
        batch("ZINC OXIDE", size=5, dry_blending=run(date_id))
        for date_id in (20250401, 20250630, None)
    ]
    assert collect_rows(formulations.ingredient_demand(make_star(spark, batches))) == [
        ("ZINC OXIDE", "2025-Q1", 3, 3, 30, 30, 60.0),
        ("ALPHAMINE HYDROCHLORIDE", "2025-Q1", 1, 1, 0, 30, 30.0),
        ("ZINC OXIDE", "2025-Q2", 2, 1, 10, 0, 100.0),
    ]


def test_roc_auc_counts_concordant_pairs(spark):
    rows = [
        (True, 0.9),
        (True, 0.5),
        (False, 0.5),
        (False, 0.1),
        (False, 0.7),
        (None, 0.3),
    ]
    scores = area_under_roc(
        spark.createDataFrame(rows, "low boolean, risk double"), "low", "risk"
    )
    assert scores == {"rows": 5, "area_under_roc": 4.5 / 6}


def test_roc_auc_distinguishes_nearly_equal_risks(spark):
    rows = [
        (False, 0.5),
        (True, 0.5 + 1e-12),
        (False, 0.5 + 2e-12),
        (True, 0.5 + 3e-12),
    ]
    scores = area_under_roc(
        spark.createDataFrame(rows, "low boolean, risk double"), "low", "risk"
    )
    assert scores["area_under_roc"] == 0.75


def test_demand_forecast_extrapolates_steep_growth_without_damping(spark):
    sizes = {20220701: 100, 20230701: 400, 20240701: 1600}
    star = make_star(
        spark,
        [
            batch(size=size, dry_blending=run(date_id))
            for date_id, size in sizes.items()
        ],
    )
    assert_same_rows(
        demand.forecast_generic_demand(star, months=1).predictions.select(
            "forecast_units"
        ),
        [(6400.0,)],
    )


def test_single_failed_batch_dominates_risk_only_when_margin_is_uncapped(spark):
    runs = [run(20250301, "0.98")] * 9 + [run(20250301, "0"), run(20250801)]
    star = make_star(spark, [batch(compression=stage_run) for stage_run in runs])
    capped_df, uncapped_df = (
        low_yield.predict_low_yield(star, max_margin=cap).predictions
        for cap in (0.04, math.inf)
    )
    assert capped_df.first().risk < 0.5 < uncapped_df.first().risk


def test_lead_time_model_beats_dosage_form_mean_baseline(spark, medium_folder):
    scores = lead_time.forecast_lead_time(open_star(spark, medium_folder)).scores
    assert scores["mean_absolute_error"] <= 0.8 * scores["baseline_mean_absolute_error"]


def test_low_yield_model_meets_auc_threshold_on_holdout(spark, medium_folder):
    assert (
        low_yield.predict_low_yield(open_star(spark, medium_folder)).scores[
            "area_under_roc"
        ]
        >= 0.8
    )


def test_demand_model_beats_previous_six_months_baseline(spark, large_folder):
    scores = demand.forecast_generic_demand(open_star(spark, large_folder)).scores
    assert scores["mean_absolute_error"] <= 0.8 * scores["baseline_mean_absolute_error"]


@pytest.mark.parametrize(
    "forecast, prediction, column, altered, expected_rows",
    [
        (
            lead_time.forecast_lead_time,
            ["jo_id", "predicted_days"],
            "date_id",
            "if(stage IN ('compression', 'coating', 'encapsulation'), 20301231, date_id)",
            "count_if(stage = 'dry_blending' AND day >= '2025-07-01')",
        ),
        (
            low_yield.predict_low_yield,
            ["fact_id", "risk"],
            "yield_pct",
            "if(stage = final_stage, 0.5, yield_pct)",
            "count_if(stage = final_stage AND day >= '2025-07-01')",
        ),
        (
            demand.forecast_generic_demand,
            ["generic_name", "month", "forecast_units"],
            "date_id",
            "20250801",
            "6 * count(DISTINCT generic_name) FILTER (stage = 'dry_blending' AND day < '2025-07-01')",
        ),
    ],
)
def test_forecasts_cover_every_row_without_data_leakage(
    spark, awkward_folder, forecast, prediction, column, altered, expected_rows
):
    star = open_star(spark, awkward_folder)
    joined_df = star.fact.join(
        star.products.select("product_id", "final_stage"), "product_id"
    )
    perturbed_col = expr(f"if(date_id >= 20250701, {altered}, {column})")
    perturbed_fact_df = joined_df.withColumn(column, perturbed_col).drop("final_stage")
    perturbed_star = Star(
        lambda table: perturbed_fact_df if table is FACT else star.read(table)
    )

    predicted_rows = collect_rows(forecast(star).predictions, *prediction)
    assert [(len(predicted_rows),)] == query_runs(
        awkward_folder, f"SELECT {expected_rows} FROM joined"
    )
    assert all(0 <= row[-1] < float("inf") for row in predicted_rows)
    assert_same_rows(
        forecast(perturbed_star).predictions.select(*prediction), predicted_rows
    )


def test_models_predict_without_training_data(spark):
    star = make_star(
        spark, [batch(dry_blending=run(20250301), compression=run(20250305))]
    )
    start = date(2023, 1, 1)
    assert collect_rows(
        lead_time.forecast_lead_time(star, start).predictions,
        "actual_days",
        "predicted_days",
    ) == [(4, 0.0)]
    assert collect_rows(
        low_yield.predict_low_yield(star, start).predictions, "is_low", "risk"
    ) == [(None, 0.5)]
