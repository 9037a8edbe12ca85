"""Each job equals the DuckDB statement of what it returns, on the delivered sf0.001 tables."""

import pytest

from driveline.plans import forecast, preparation, snapshots
from tests.conftest import duck_over


ORDERED = [
    (forecast.fleet_forecast_job, forecast.FLEET_FORECAST_SQL),
    (preparation.label_distribution_job, preparation.LABEL_DISTRIBUTION_SQL),
    (snapshots.preview_snapshots_job, snapshots.PREVIEW_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_job_row_order(spark, mid_tables, job, sql):
    want = duck_over(mid_tables).execute(sql).fetchall()
    got = job(spark, mid_tables).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
