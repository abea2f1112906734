"""Every job that has reference SQL returns exactly what the SQL computes."""

import pytest

from staylake import jobs
from staylake.sql import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

REFERENCE = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = str(data_dir / folder)
    df = getattr(jobs, name)(spark, base)
    columns = df.columns
    problems = diff(rows_of_spark(df, columns), rows_of_duck(duck(base), REFERENCE[name], columns))
    assert not problems, "\n".join(problems)
