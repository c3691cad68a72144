import pytest

from tessera.plans import bus as B
from tests.helpers import assert_same

CASES = [
    (B.bus_report_load, B.BUS_REPORT_LOAD_SQL),
    (B.bus_vehicle_steps, B.BUS_VEHICLE_STEPS_SQL),
    (B.bus_distance_traveled, B.BUS_DISTANCE_TRAVELED_SQL),
    (B.bus_average_speed, B.BUS_AVERAGE_SPEED_SQL),
    (B.bus_day_summary, B.BUS_DAY_SUMMARY_SQL),
    (B.bus_speed_excesses, B.BUS_SPEED_EXCESSES_SQL),
    (B.bus_latest_positions, B.BUS_LATEST_POSITIONS_SQL),
    (B.bus_hourly_activity, B.BUS_HOURLY_ACTIVITY_SQL),
    (B.bus_stop_headways, B.BUS_STOP_HEADWAYS_SQL),
    (B.bus_reports_with_context, B.BUS_REPORTS_WITH_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bus_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)
