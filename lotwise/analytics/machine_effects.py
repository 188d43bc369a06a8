"""Estimate each machine's effect on yield, controlling for its product mix.

For each stage, yield = stage mean + machine effect + product effect is fitted by ridge regression. Given the machine
effects, each product effect has a closed form, so the products can be eliminated from the normal equations one
shard at a time (a Schur complement). The reduced system has one equation per machine and is solved exactly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from lotwise.functions.ratios import yield_sum
from lotwise.reports.ordering import stage_order
from lotwise.star import Star

_PRODUCT_SHARDS = 16

_EQUATIONS_SCHEMA = "stage string, machine_id long, runs long, total double, explained double, peers array<long>, shared array<double>"
_EFFECTS_SCHEMA = "stage string, machine_id long, batch_count long, raw_yield_pct double, adjusted_yield_pct double"


def _eliminate_products(yield_stats: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Eliminate one shard of a stage's product effects and return its contribution to each machine's equation."""
    machines, row_idx = np.unique(yield_stats["machine_id"], return_inverse=True)
    products, col_idx = np.unique(yield_stats["product_id"], return_inverse=True)
    run_counts, totals = np.zeros((2, len(machines), len(products)))
    run_counts[row_idx, col_idx], totals[row_idx, col_idx] = (
        yield_stats["runs"],
        yield_stats["total"],
    )
    weights = run_counts / (run_counts.sum(axis=0) + penalty)
    return pd.DataFrame(
        {
            "stage": yield_stats["stage"].iloc[0],
            "machine_id": machines,
            "runs": run_counts.sum(axis=1).astype("int64"),
            "total": totals.sum(axis=1),
            "explained": weights @ totals.sum(axis=0),
            "peers": [machines] * len(machines),
            "shared": list(weights @ run_counts.T),
        }
    )


def _solve_machines(equations: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Sum a stage's per-shard contributions and solve for its machine effects."""
    sums = equations.groupby("machine_id")[["runs", "total", "explained"]].sum()
    machines = sums.index
    run_counts = sums["runs"].to_numpy()
    coupling = np.zeros((len(machines), len(machines)))
    for machine_id, peer_ids, values in zip(
        equations["machine_id"], equations["peers"], equations["shared"]
    ):
        coupling[machines.get_loc(machine_id), machines.get_indexer(peer_ids)] += values
    stage_mean = sums["total"].sum() / run_counts.sum()
    residuals = (sums["total"] - sums["explained"]).to_numpy() - stage_mean * (
        run_counts - coupling.sum(axis=1)
    )
    effects = np.linalg.solve(np.diag(run_counts + penalty) - coupling, residuals)
    return pd.DataFrame(
        {
            "stage": equations["stage"].iloc[0],
            "machine_id": machines,
            "batch_count": run_counts,
            "raw_yield_pct": sums["total"].to_numpy() / run_counts,
            "adjusted_yield_pct": stage_mean
            + effects
            - np.average(effects, weights=run_counts),
        }
    )


def machine_product_yield_effects(star: Star, penalty: float = 5.0) -> DataFrame:
    """Return each machine's mean yield per stage, both raw and adjusted to the stage's average product mix.

    `penalty` is the L2 regularization strength, which shrinks machines and products with few runs towards the stage
    mean. Only per-machine, per-product aggregates are sent to Python, so their size is bounded by the dimension tables.
    """
    runs = star.fact.filter(
        col("machine_id").isNotNull() & col("yield_pct").isNotNull()
    )
    yield_stats = runs.groupBy("stage", "product_id", "machine_id").agg(
        count("*").alias("runs"),
        (yield_sum(col("yield_pct")) * 100).cast("double").alias("total"),
    )
    effects = (
        yield_stats.withColumn(
            "shard", pmod(xxhash64("product_id"), lit(_PRODUCT_SHARDS))
        )
        .groupBy("stage", "shard")
        .applyInPandas(
            lambda shard: _eliminate_products(shard, penalty), _EQUATIONS_SCHEMA
        )
        .groupBy("stage")
        .applyInPandas(
            lambda equations: _solve_machines(equations, penalty), _EFFECTS_SCHEMA
        )
    )
    return (
        effects.join(star.machines, "machine_id")
        .select(
            "stage",
            "machine_name",
            "batch_count",
            "raw_yield_pct",
            "adjusted_yield_pct",
        )
        .orderBy(stage_order(), "adjusted_yield_pct", "machine_name")
    )
