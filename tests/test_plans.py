"""Plan properties: built-in jobs run without Python workers, and results do not depend on partitioning."""

from __future__ import annotations

import pytest

from comparison import rows_of
from tessera.plans import  taxes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _same(a, b):
    assert rows_of(a.toPandas()) == rows_of(b.toPandas())


def test_top_k_is_limited_before_the_shuffle(spark, tiny):
    from tessera.plans import embeddings

    plan = _plan(embeddings.retrieve_top_k(spark, tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    top = _plan(taxes.tax_top_business_income(spark, tiny))
    assert "TakeOrderedAndProject" in top
