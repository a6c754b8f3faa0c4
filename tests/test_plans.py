"""Plan properties: no Python outside script destinations; results independent of shuffle width."""

import collections
import inspect
import os

import pytest

from logweave.plans import delivery, messages, parsing, reports, scripts, sources
from tests.helpers import norm

PYTHON_OPERATORS = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow")
SCRIPT_JOBS = {
    "callback_params", "typed_pairs_callback", "script_counter_destinations", "delivery_stats", "raw_script_destination", "typed_script_delivery",
}


def batch_jobs():
    jobs = {}
    for module in (parsing, messages, delivery, sources, reports, scripts):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            if (
                fn.__module__ == module.__name__
                and list(signature.parameters)[:2] == ["spark", "tables_dir"]
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = fn
    return jobs


JOBS = batch_jobs()


@pytest.mark.parametrize("name", sorted(set(JOBS) - SCRIPT_JOBS))
def test_no_python_in_plan(spark, data_root, name):
    plan = JOBS[name](spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS)


@pytest.mark.parametrize("name", ["running_counter", "bulk_batches", "state_get", "feed_last_n", "gource_export",
                                  "rule_hits_per_host", "receive_lag_by_source", "monitor_snapshots"])
def test_results_do_not_depend_on_shuffle_width(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(collections.Counter(tuple(norm(x) for x in r) for r in JOBS[name](spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_documents_without_a_date_are_numbered_in_many_slices(spark):
    ids = [f"{0x69A00000 + second:08x}{'0' * 16}" for second in range(50)]
    docs = spark.createDataFrame([(None, i) for i in ids] + [("", i) for i in ids], "DATE string, doc_id string")
    slices = [r[0] for r in docs.orderBy(*delivery.date_order()).select(delivery.date_slice("DATE", "doc_id")).collect()]
    assert len(set(slices)) == 100
