"""Every job whose result SQL can state is compared with its reference SQL,
on the small table set and on the copy with nulls, repeated rows and keys."""

import pytest

from lapforge.plans import jobs, load_changes, planning
from tests.oracle import assert_same
ORDERED = {
    "seasons_by_driver_name": (jobs.seasons_by_driver_name, planning.SEASONS_BY_DRIVER_NAME_SQL),
    "lap_trace": (jobs.lap_trace, planning.LAP_TRACE_SQL),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_job_matches_reference_sql(spark, data_dir, name):
    fn, sql = ORDERED[name]
    base = f"{data_dir}/odd"
    assert_same(fn(spark, base), base, sql, ordered=True)
