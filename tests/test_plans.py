"""Physical plans of the main jobs stay in the JVM and never pair rows blindly."""

import pytest

from searchmatch.plans import text
from searchmatch.plans.corpus import Corpus

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_judgment_scan_prunes_columns(spark, data_root):
    labels = Corpus(spark, f"{data_root}/sf0.001").labels
    plan = _plan(labels)
    assert "ReadSchema: struct<id:bigint,product_uid:bigint,relevance:string>" in plan
