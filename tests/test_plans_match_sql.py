"""Test that each plan with reference SQL matches its results and avoids unscalable operators."""

from __future__ import annotations

import pytest

from ebbwatch.plans.catalog import get_all_plans, get_plan_sql
from tests.compare import assert_matches_sql
from tests.executed import executed_plans

PLANS_WITH_SQL = [name for name in get_all_plans() if get_plan_sql(name)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with executed_plans(spark) as plans:
        assert_matches_sql(
            get_all_plans()[name](spark, data_dir), data_dir, get_plan_sql(name)
        )
    assert plans and not [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ]
