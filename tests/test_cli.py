"""The command-line entry: list reports, run one, run the build."""

from __future__ import annotations

import os

from tierscope.__main__ import main, report_names
from tierscope.sources.store import open_table


def test_report_names_cover_the_reports():
    names = report_names()
    assert {"revenue_by_state", "kmeans_fit_exact", "tier_impact", "build_analytics_base"} <= set(names)
    assert "base" not in names and "segmented" not in names


def test_report_and_build_commands(spark, data_dir, scratch, capsys):
    folder = os.path.join(data_dir, "sf0.001")
    assert main(["report", "top_states", "--source", folder, "--show", "5"]) == 0
    assert "customer_state" in capsys.readouterr().out
    out = os.path.join(scratch, "result")
    assert main(["report", "revenue_by_state", "--source", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["build", "--source", folder, "--out", os.path.join(scratch, "warehouse"), "--method", "exact"]) == 0
    assert open_table(spark, os.path.join(scratch, "warehouse", "analytics_base")).count() > 0
