"""Check that each job with a SQL definition matches it exactly and uses a scalable query plan."""

import pytest

from serialis.plans.definitions import load_job_sql, has_definition
from serialis.plans.registry import JOBS
from tests.support import to_multiset
from tests.watching import watching

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", list(filter(has_definition, JOBS)))
def test_job_matches_sql_definition(spark, awkward_dir, awkward_sql, name, capsys):
    with watching(spark) as metrics:
        result_df = JOBS[name](spark, awkward_dir)
        result_df.explain()
        actual_rows = to_multiset(result_df)
    plan = capsys.readouterr().out
    expected = awkward_sql.sql(load_job_sql(name))
    expected_rows = to_multiset(expected.fetchall())

    assert expected_rows
    assert result_df.columns == expected.columns
    assert actual_rows == expected_rows
    assert [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in plan or metrics.steps(operator)
    ] == []
    assert "Exchange SinglePartition" not in plan
