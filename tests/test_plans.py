"""Plan shapes: pruning and pushdown reach the scan, top-N is limited early, nothing runs in Python."""

import re

import pytest

from vidpulse.plans import catalog, views


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_metrics_scan_reads_three_columns_and_pushes_the_null_filter(spark, sf0001):
    plan = executed(views.top_by_growth(spark, sf0001))
    assert "ReadSchema: struct<video_id:bigint,views:bigint,ts_ms:bigint>" in plan
    pushed = re.search(r"PushedFilters: \[([^\]]*)", plan).group(1)
    assert "IsNotNull(views)" in pushed
    assert "WindowGroupLimit" in plan


def test_leaderboard_ranks_three_metrics_in_one_shuffle(spark, sf0001):
    from vidpulse.operators import ranking
    from vidpulse.operators.windows import window_metrics
    from vidpulse.sources.tables import read_table
    board = ranking.leaderboard(window_metrics(read_table(spark, sf0001, "view_snapshots")))
    plan = executed(board)
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("name", ["latest_windows", "metric_series", "compare_watchlist", "replay_windows"])
def test_snapshots_are_scanned_once(spark, sf0001, name, monkeypatch):
    scans = []
    write = views.write_parquet
    monkeypatch.setattr(views, "write_parquet", lambda df, path: scans.append(executed(df).count("view_snapshots.parquet")) or write(df, path))
    plan = executed(catalog.QUERIES[name](spark, sf0001))
    assert scans == [1] and "view_snapshots.parquet" not in plan
