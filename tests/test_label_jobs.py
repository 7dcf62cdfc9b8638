"""Label jobs against their plain-SQL statements."""

import pytest

from barkit.plans import label_jobs as jobs
from tests.oracle import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    (jobs.label_table_build, jobs.LABEL_TABLE_BUILD_SQL, ["symbol", "bar_date"]),
    (jobs.label_crosstab, jobs.LABEL_CROSSTAB_SQL, ["symbol", "year", "lprofit_ind", "sprofit_ind"]),
    (jobs.yearly_label_stats, jobs.YEARLY_LABEL_STATS_SQL, ["symbol", "year"]),
    (jobs.two_bar_labels, jobs.TWO_BAR_LABELS_SQL, ["symbol", "bar_date"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_label_job_matches_sql(spark, request, scratch_dir, which, job, sql, keys):
    tables = request.getfixturevalue(which)
    if "out_dir" in job.__code__.co_varnames:
        got = spark_frame(job(spark, tables, out_dir=scratch_dir))
    else:
        got = spark_frame(job(spark, tables))
    want = duckdb_frame(tables, sql)
    assert_frames_match(got, want, keys)
