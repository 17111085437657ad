import re

import pytest


@pytest.fixture
def native(spark):
    """Fail the test if any of its queries used a Python UDF or a Cartesian or nested loop join."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return [latest.apply(index) for index in range(latest.size())]

    last_id = max((e.executionId() for e in get_recent_executions()), default=-1)
    yield
    plans = [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_id
    ]
    assert plans
    assert not re.findall(
        r"EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )
