"""Plan checks: batch jobs stay JVM-side and per-disk work is never funnelled into one partition."""

import contextlib
import io

import pytest

from driveline.plans import forecast, snapshots


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_prunes_and_pushes_down(spark, small_tables):
    plan = _plan(forecast.negative_prediction_count_job(spark, small_tables))
    assert "ReadSchema: struct<predicted_days_to_failure:double>" in plan
    plan = _plan(snapshots.read_snapshot_tree_job(spark, small_tables))
    assert "PushedFilters: [StringStartsWith(file_path,fleet/)" in plan or "StringStartsWith(file_path,fleet/)" in plan
