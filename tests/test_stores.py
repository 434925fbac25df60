"""Day-partitioned ledger and register stores give the same reports and prune by day."""

import os

import pytest

from conftest import tables
from levyrecon.sources.register_store import read_register_store, store_levy_register
from levyrecon.sources.tables import LevyInputs


def _plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_whole_register_replaces_the_earlier_one(spark, scratch):
    register = LevyInputs.from_dir(spark, tables("sf0.001")).levy_register
    store_levy_register(register, scratch)
    one_day = register.where("to_date(coll_date) = DATE '2023-11-19'")
    store_levy_register(one_day, scratch, whole=False)
    assert read_register_store(spark, scratch).count() == register.count()
    store_levy_register(one_day, scratch)
    assert read_register_store(spark, scratch).count() == one_day.count() > 0
