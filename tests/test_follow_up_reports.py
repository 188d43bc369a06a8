"""Tests for the follow-up reports and dashboard against hand-calculated results: ties, nulls and exact thresholds."""

from datetime import date
from decimal import Decimal

from lotwise.reports import (
    daily,
    dashboard,
    downtime,
    findings,
    improvement,
    lead_time,
    loss,
    restatement,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import batch, run, make_star

MARCH_RUN = run(20250301)


def targets(*versions: tuple[str, str, date]) -> list[dict]:
    """Build TABLET yield target rows from (stage, target percent, effective date) tuples."""
    return [
        dict(
            target_id=target_id,
            stage=stage,
            dosage_form="TABLET",
            target_yield_pct=Decimal(pct),
            effective_date=effective_date,
        )
        for target_id, (stage, pct, effective_date) in enumerate(versions, 1)
    ]


ACTIVE_TARGETS = targets(
    ("dry_blending", "98", date(2025, 1, 1)), ("compression", "97", date(2025, 1, 1))
)


def test_recoverable_units_equal_yield_shortfall_times_stage_input(spark):
    batches = [
        batch(dry_blending=run(None, "0.9"), compression=run(None, "0.965")),
        batch(dry_blending=run(None, "0.98"), compression=run(None, "0.97")),
        batch(size=100, compression=run(None, "0.87"), coating=run(None, "0.5")),
    ]
    assert collect_rows(
        improvement.recoverable_loss(
            make_star(spark, batches, dim_stage_target=ACTIVE_TARGETS)
        )
    ) == [
        ("ALPHAMINE", "dry_blending", 1, 80),
        ("ALPHAMINE", "compression", 2, 15),
    ]


def test_quarterly_review_compares_with_previous_non_empty_quarter(spark):
    runs = [
        (20241231, "0.9599"),
        (20241001, "0.96"),
        (20241101, "1"),
        (20241101, None),
        (20250401, "0"),
        (None, "0"),
    ]
    star = make_star(
        spark,
        [
            batch(compression=run(*run_args), coating=run(20250101, "0"))
            for run_args in runs
        ],
    )
    assert collect_rows(
        improvement.quarterly_yield_review(star).drop("generic_name", "dosage_form")
    ) == [
        (2024, 4, 3, 1, 33.3, None),
        (2025, 2, 1, 1, 100.0, 66.7),
    ]


def test_attainment_uses_point_in_time_target_as_inclusive_threshold(spark):
    versions = targets(
        ("compression", "95", date(2025, 3, 1)),
        ("compression", "97", date(2025, 3, 15)),
    )
    runs = [
        (20250228, "1"),
        (20250314, "0.95"),
        (20250315, "0.95"),
        (20250331, "0.97"),
        (20250320, None),
        (None, "1"),
    ]
    star = make_star(
        spark,
        [batch(compression=run(*run_args)) for run_args in runs],
        dim_stage_target=versions,
    )
    assert collect_rows(improvement.monthly_target_attainment(star)) == [
        ("2025-03", "compression", 3, 2, 66.7)
    ]


def test_yield_cascade_requires_yield_and_target_at_both_stages(spark):
    yield_pairs = [
        ("0.97", "0.96"),
        ("0.97", "0.97"),
        ("0.98", "0.96"),
        ("0.98", "0.97"),
        *[("1", "1")] * 2,
        (None, "0"),
    ]
    batches = [
        batch(
            dry_blending=run(20250301, upstream), compression=run(20250201, downstream)
        )
        for upstream, downstream in yield_pairs
    ]
    batches += [batch(dry_blending=run(20241231, "0"), compression=run(20250101, "0"))]
    failed_run = run(20250302, "0")
    batches += [
        batch(
            "BETA",
            dry_blending=run(20250301, "1"),
            compression=failed_run,
            coating=failed_run,
        )
    ]
    assert collect_rows(
        improvement.yield_cascade(
            make_star(spark, batches, dim_stage_target=ACTIVE_TARGETS)
        )
    ) == [
        ("ALPHAMINE", "TABLET", "blend_to_compression", 6, 2, 2, 1, 50.0, 25.0),
        ("BETA", "TABLET", "blend_to_compression", 1, 0, 1, 0, None, 100.0),
    ]


def test_lead_time_percentiles_use_nearest_rank(spark):
    compression_dates = [
        20250228,
        20250302,
        20250302,
        20250304,
        20250305,
        20250306,
        20250307,
        20250308,
        20250309,
        20250331,
    ]
    batches = [
        batch(dry_blending=MARCH_RUN, compression=run(date_id))
        for date_id in [*compression_dates, None]
    ]
    batches += [
        batch(compression=MARCH_RUN, coating=run(date_id))
        for date_id in (20250302, 20250303, 20250307)
    ]
    assert_same_rows(
        lead_time.lead_time_breakdown(make_star(spark, batches)).drop("generic_name"),
        [
            ("blend_to_compression", 10, 6.4, 4, 8, 30),
            ("compression_to_coating", 3, 3.0, 2, 6, 6),
        ],
    )


def test_sla_breach_counts_toward_each_applicable_factor(spark):
    on_time_batch = batch(
        dry_blending=MARCH_RUN, compression=run(20250322, machine="PRESS")
    )
    batches = [
        on_time_batch,
        batch(dry_blending=MARCH_RUN, compression=run(20250323, machine="PRESS")),
        batch("BETA", dry_blending=run(20250201), compression=run(20250323)),
        batch("BETA", dry_blending=MARCH_RUN),
    ]
    assert_same_rows(
        lead_time.sla_breach_drivers(make_star(spark, batches)),
        [
            ("month", "2025-02", 1, 1, 100.0, 50.0),
            ("month", "2025-03", 2, 1, 50.0, 50.0),
            ("machine", "PRESS", 2, 1, 50.0, 50.0),
            ("generic", "ALPHAMINE", 2, 1, 50.0, 50.0),
            ("generic", "BETA", 1, 1, 100.0, 50.0),
        ],
    )
    assert (
        collect_rows(
            lead_time.sla_breach_drivers(make_star(spark, [on_time_batch])),
            "share_of_late_pct",
        )
        == [(None,)] * 3
    )


def test_loss_rate_requires_loss_output_and_blending_date(spark):
    batches = [
        batch(dry_blending=run(20250301, "0.9"), compression=run(None, "0.9", 800)),
        batch(dry_blending=MARCH_RUN, compression=run(None, "1.01", 1000)),
        batch(dry_blending=MARCH_RUN, compression=run(None, "0.5")),
        batch(dry_blending=MARCH_RUN, compression=run(units=5)),
        batch(compression=run(20250301, "0.5", 5)),
        batch(form="CAPSULE", dry_blending=MARCH_RUN, encapsulation=run(None, "0", 0)),
    ]
    assert collect_rows(
        loss.loss_rate_by_month_and_form(make_star(spark, batches))
    ) == [
        ("2025-03", "CAPSULE", 1, 1000.0, 0, None),
        ("2025-03", "TABLET", 2, 180.0, 1800, 10.0),
    ]


def test_running_totals_reset_each_period_and_rolling_mean_spans_30_days(spark):
    outputs = [
        (20241231, 30),
        (20250101, 60),
        (20250201, 300),
        (None, 7),
        (20250301, None),
    ]
    report_df = daily.daily_output_to_date(
        make_star(
            spark, [batch(compression=run(date_id, units=n)) for date_id, n in outputs]
        )
    )
    metrics_by_date = {
        day: tuple(metrics) for _, day, *metrics in collect_rows(report_df)
    }
    assert len(metrics_by_date) == 33
    assert metrics_by_date[date(2024, 12, 31)] == (30, 30, 30, 1.0)
    assert metrics_by_date[date(2025, 1, 1)] == (60, 60, 60, 3.0)
    assert [metrics_by_date[date(2025, 1, day)] for day in (29, 30, 31)] == [
        (0, 60, 60, 3.0),
        (0, 60, 60, 2.0),
        (0, 60, 60, 0.0),
    ]
    assert metrics_by_date[date(2025, 2, 1)] == (300, 300, 360, 10.0)


def test_cube_counts_distinct_job_orders_in_every_subtotal(spark):
    batches = [
        batch(
            dry_blending=run(20250331, "0.9"),
            compression=run(20250401, "0.8", 700, "PRESS"),
        ),
        batch(
            dry_blending=run(20250401),
            compression=run(20250402, "1", 900, "PRESS"),
            coating=run(None, "0", 5),
        ),
    ]
    cube_df = dashboard.dashboard_cube(make_star(spark, batches))
    assert cube_df.count() == 2 * (1 + 2 + 2 + 2 + 3 + 3 + 2 + 3)
    assert_same_rows(
        cube_df.filter("rollup_level IN (0, 7, 14, 15)"),
        [
            (0, "2025-03", "TABLET", "dry_blending", "(none)", 1, 1, None, 0.9),
            (0, "2025-04", "TABLET", "dry_blending", "(none)", 1, 1, None, None),
            (0, "2025-04", "TABLET", "compression", "PRESS", 2, 2, 1600, 0.9),
            (7, "2025-03", "ALL", "ALL", "ALL", 1, 1, None, 0.9),
            (7, "2025-04", "ALL", "ALL", "ALL", 3, 2, 1600, 0.9),
            (14, "ALL", "ALL", "ALL", "(none)", 2, 2, None, 0.9),
            (14, "ALL", "ALL", "ALL", "PRESS", 2, 2, 1600, 0.9),
            (15, "ALL", "ALL", "ALL", "ALL", 4, 2, 1600, 0.9),
        ],
    )


def test_combined_risk_requires_top_loss_rank_and_majority_of_low_yield_batches(spark):
    batches = [batch(f"G{i:02}", compression=run(None, "0.95")) for i in range(15)]
    batches += [
        batch("HALF", dry_blending=MARCH_RUN, compression=run(20250323, "0.9595")),
        batch("HALF", dry_blending=MARCH_RUN, compression=run(20250322, "0.96")),
        batch("IDLE"),
    ]
    scorecards = {
        name: tuple(metrics)
        for name, *metrics in collect_rows(
            dashboard.generic_risk_scorecard(make_star(spark, batches))
        )
    }
    assert scorecards["HALF"] == (2, 2000, 1, 1, 81, 1, False)
    assert (scorecards["G13"], scorecards["G14"]) == (
        (1, 1000, 1, 0, 50, 15, True),
        (1, 1000, 1, 0, 50, 16, False),
    )
    assert scorecards["IDLE"] == (1, 1000, 0, 0, 0, 17, False)


def test_findings_use_exclusive_thresholds(spark):
    def make_compression_batches(
        generic: str, size: int, date_id: int, yields: list[str], machine: str
    ) -> list[dict]:
        runs = [
            run(date_id, yield_fraction, machine=machine) for yield_fraction in yields
        ]
        return [
            batch(generic, size=size, dry_blending=MARCH_RUN, compression=stage_run)
            for stage_run in runs
        ]

    batches = make_compression_batches(
        "ON THE LIMIT", 150, 20250322, ["0.97"] * 5, "FINE"
    )
    batches += make_compression_batches(
        "SLOW", 850, 20250323, ["0.97"] * 3 + ["0.92"] * 2, "SLOW"
    )
    batches += [
        batch("POOR", "CAPSULE", size=size, encapsulation=run(None, "0.9"))
        for size in (1000, 1000, 350)
    ]
    star = make_star(spark, batches, dim_stage_target=ACTIVE_TARGETS)
    assert_same_rows(
        findings.management_findings(star, {"SLOW": "S"}),
        [
            (
                "below_target_rate",
                "ALL",
                "ALL",
                "compression",
                20.0,
                "Compression",
                "ALL",
            ),
            (
                "yield_by_form_and_stage",
                "ALL",
                "CAPSULE",
                "encapsulation",
                90.0,
                "Encapsulation",
                "ALL",
            ),
            (
                "machine_yield",
                "SLOW",
                "ALL",
                "compression",
                95.0,
                "Compression",
                "SLOW",
            ),
            ("yield_underperformers", "POOR", "CAPSULE", "ALL", 100.0, None, "POOR"),
            ("slowest_generics", "SLOW", "ALL", "ALL", 22.0, None, "S"),
            ("concentration_pareto", "SLOW", "ALL", "ALL", 85.0, None, "S"),
            ("loss_by_stage", "ALL", "ALL", "compression", 235.0, "Compression", "ALL"),
            (
                "loss_by_stage",
                "ALL",
                "ALL",
                "encapsulation",
                235.0,
                "Encapsulation",
                "ALL",
            ),
        ],
    )


def test_restatement_reports_runs_moved_between_months_or_removed(spark):
    unchanged = batch(compression=run(20250302, "0.9", 900))
    before = [
        unchanged,
        batch(compression=run(20250331, "0.8", 800)),
        batch(coating=run(20250301)),
    ]
    after = [unchanged, batch(size=2000, compression=run(20250401)), batch()]
    assert collect_rows(
        restatement.restated_months(make_star(spark, before), make_star(spark, after))
    ) == [
        ("2025-03", "compression", 2, 1, 2000, 1000, 1700, 900, 0.85, 0.9),
        ("2025-03", "coating", 1, 0, 1000, 0, 0, 0, None, None),
        ("2025-04", "compression", 0, 1, 0, 2000, 0, 0, None, None),
    ]


def test_idle_period_spans_shutdown_but_ends_on_run_at_another_stage(spark):
    run_days = {"A": (1, 2, 3, 20, 21), "B": (1, 21), "C": (3,), "D": (None,)}
    batches = [
        batch(compression=run(day and 20250300 + day, machine=name))
        for name in run_days
        for day in run_days[name]
    ]
    star = make_star(
        spark,
        [
            *batches,
            batch(coating=run(20250320, machine="C"), compression=run(20250310)),
        ],
    )
    idle_df = downtime.machine_idle_periods(star)
    assert collect_rows(
        idle_df, "machine_name", "day(first_day)", "day(last_day)", "idle_days", "kind"
    ) == [
        ("B", 2, 20, 3, "between_runs"),
        ("C", 1, 2, 2, "leading"),
        ("C", 21, 21, 1, "ongoing"),
        ("D", 1, 21, 5, "throughout"),
    ]
