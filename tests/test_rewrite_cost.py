"""Tests for the layout report on a fact table large enough to need many partitions."""

from lotwise.plans.setup import create_warehouse
from lotwise.reports import layout
from tests.support.compare import collect_rows
from tests.support.tables import batch, run, make_star_tables, write_folder


def test_join_scales_partitions_with_row_count_and_avoids_sort(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    num_batches = 6 * spark.sparkContext.defaultParallelism
    folder = write_folder(
        tmp_path, **make_star_tables([batch(dry_blending=run(20250301))] * num_batches)
    )
    report_df = layout.rewrite_cost_by_month(
        create_warehouse(spark, str(tmp_path / "warehouse"), folder)
    )
    assert report_df.collect() and collect_rows(report_df) == [
        ("2025-03", 5 * num_batches, 1, 5 * num_batches, 100)
    ]
    plan = plan_of(report_df)
    assert f", {num_batches // 2}), REPARTITION_BY_NUM" in plan
    assert "ShuffledHashJoin [jo_id" in plan and "Sort [jo_id" not in plan
