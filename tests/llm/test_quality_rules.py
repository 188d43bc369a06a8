"""Tests for text statistics, robust covariance estimation and the quality filters built on them."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, count_if, inline, lit

from lotwise.llm import robust_covariance
from lotwise.llm.quality_rules import drop_outliers, judge_quality
from lotwise.llm.text_statistics import text_statistics
from lotwise.runtime.scratch import Scratch
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def test_statistics_match_brute_force(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "l\nl\n l\n \n \nl\r\n#*$%&|<>",
    ]
    texts += ["".join(rng.choices("ab \n#", k=rng.randrange(80))) for _ in range(100)]
    texts += [generate_text(1, 60_000), "same " * 100_000]
    stats = make_documents(spark, texts).select(
        "doc_id", inline(array(text_statistics(col("text"))))
    )
    assert [row[1:6] for row in sorted(collect_rows(stats))] == list(
        map(brute_force.statistics, texts)
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        robust_covariance.chi_square_quantile(*args)
        for args in ((0.95, 1), (0.975, 5), (0.999, 6))
    ]
    assert quantiles == pytest.approx([3.841, 12.833, 22.458], abs=0.001)


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[100.0, 60, 0], [60, 100, -30], [0, -30, 50]])
    clean = rng.multivariate_normal([5, -20, 0], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([60, -70, 40], 3, (1000, 3))])
    cohorts = {
        "clean": clean,
        "spoilt": contaminated,
        "flat": np.ones((10, 3)),
        "single": np.zeros((1, 3)),
    }
    rows = [
        (name, point) for name, points in cohorts.items() for point in points.tolist()
    ]
    points = Scratch(spark).keep(
        spark.createDataFrame(rows, "cohort string, point array<double>").coalesce(2)
    )

    estimates = robust_covariance.fit(points, 3, 0.75, Scratch(spark))
    outlier_distances = robust_covariance.with_distance(
        estimates.withColumn("point", lit([60.0, -70.0, 40.0])), 3
    )
    for cohort, center, entries, point, distance in collect_rows(outlier_distances):
        cholesky_factor = np.zeros((3, 3))
        cholesky_factor[np.tril_indices(3)] = entries
        scatter = cholesky_factor @ cholesky_factor.T
        offset = np.subtract(point, center)
        assert distance == pytest.approx(offset @ np.linalg.solve(scatter, offset))
        if cohort in ("flat", "single"):
            assert (scatter == np.eye(3)).all() and (center == cohorts[cohort][0]).all()
        else:
            assert center == pytest.approx([5, -20, 0], abs=1) and distance > 80
            assert scatter == pytest.approx(
                covariance, abs=10 if cohort == "clean" else 50
            )


def test_detects_outliers_relative_to_each_group(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", " | ")

    cases = {
        "prose": [{"text": generate_text(seed, 60 + 10 * seed)} for seed in range(70)],
        "very long prose": [{"text": generate_text(0, 20_000)}],
        "table among prose": [{"text": make_table_text(seed)} for seed in range(12)],
        "shouting": [{"text": generate_text(1, 200).upper()}],
        "table among tables": [
            {"text": make_table_text(seed), "lang": "de", "source": None}
            for seed in range(60)
        ],
        "prose among tables": [
            {"text": generate_text(2, 200), "lang": "de", "source": None}
        ],
        "prose in a small source": [{"text": generate_text(3, 200), "source": "small"}],
        "table in a small source": [
            {"text": make_table_text(seed), "source": "small"} for seed in range(5)
        ],
    }
    case_names = [name for name, rows in cases.items() for _ in rows]
    results = collect_rows(
        judge_quality(make_documents(spark, sum(cases.values(), []))),
        "doc_id",
        "base_failed",
        "kept",
    )
    inlier_cases = {
        "prose",
        "very long prose",
        "table among tables",
        "prose in a small source",
    }
    assert sorted(results) == [
        (doc_id, False, name in inlier_cases) for doc_id, name in enumerate(case_names)
    ]


def test_distances_are_stable_when_group_grows_by_one_document(spark):
    table_texts = [generate_text(seed, 150).replace(" ", " | ") for seed in range(60)]
    sizes = (19, 20, 59, 60)
    rows = [{"text": generate_text(seed, 100 + seed)} for seed in range(800)]
    rows += [
        {"text": text, "source": str(size)}
        for size in sizes
        for text in table_texts[:size]
    ]
    source_stats = (
        judge_quality(make_documents(spark, rows))
        .groupBy("source")
        .agg(avg("distance"), count_if("kept"))
    )
    avg_distances, kept_counts = (
        {row[0]: row[column] for row in collect_rows(source_stats)} for column in (1, 2)
    )
    assert [avg_distances["19"], avg_distances["59"]] == pytest.approx(
        [avg_distances["20"], avg_distances["60"]], rel=0.12
    )
    assert (kept_counts["59"], kept_counts["60"]) == (59, 60)


def test_estimate_matches_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(0, 10, (9, 2)), rng.normal(80, 10, (3, 2))])
    consistency_factor = 0.75 / robust_covariance.chi_square_probability(
        robust_covariance.chi_square_quantile(0.75, 2), 4
    )

    def compute_scatter(subset: tuple) -> np.ndarray:
        return np.eye(2) + consistency_factor * np.cov(np.transpose(subset), bias=True)

    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(compute_scatter(subset)),
    )
    df = spark.createDataFrame(
        [("all", point) for point in points.tolist()],
        "cohort string, point array<double>",
    )
    ((_, center, cholesky_factor),) = collect_rows(
        robust_covariance.fit(Scratch(spark).keep(df), 2, 0.75, Scratch(spark))
    )
    assert center == pytest.approx(np.mean(best_subset, axis=0))
    assert cholesky_factor == pytest.approx(
        np.linalg.cholesky(compute_scatter(best_subset))[np.tril_indices(2)]
    )


def test_base_rules_apply_exact_thresholds(spark):
    def make_text(num_repeated: int, num_unique: int) -> str:
        return " ".join(
            ["w10"] * num_repeated + [f"w{n}" for n in range(20, 20 + num_unique)]
        )

    texts = [
        make_text(0, 49),
        make_text(0, 50),
        make_text(25, 25),
        make_text(26, 25),
        None,
        "",
    ]
    results = sorted(
        collect_rows(
            judge_quality(make_documents(spark, texts)),
            "doc_id",
            "base_failed",
            "kept",
            "distance",
        )
    )
    assert [row[1] for row in results] == [True, False, False, True, True, True]
    assert all(row[2:] == (False, None) for row in results if row[1])


def test_drops_outliers_and_keeps_inliers_with_same_id(spark):
    inliers = [
        {"doc_id": seed, "text": generate_text(seed, 100 + seed)} for seed in range(30)
    ]
    inliers += [
        inliers[0],
        {"doc_id": None, "text": generate_text(30, 120), "lang": None, "source": None},
    ]
    outliers = [
        {"doc_id": 1, "text": generate_text(1, 200).upper()},
        {"doc_id": 2, "text": "too short"},
    ]
    outliers += [{"doc_id": None, "text": None, "lang": None, "source": None}] * 2
    assert_same_rows(
        drop_outliers(make_documents(spark, inliers + outliers)),
        collect_rows(make_documents(spark, inliers)),
    )
