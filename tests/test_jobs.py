"""The jobs that write tables: daily run, backfill, ledger ingest and streams."""

import datetime as dt
import os
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import tables
from golden import RUN_DATE, golden_inputs
from levyrecon.config import DEFAULT_CONFIG
from levyrecon.functions.dates import RunDates
from levyrecon.operators.ingest import split_legs
from levyrecon.plans import daily, history, queries
from levyrecon.plans.levy import LevyPlan
from levyrecon.plans.progress import completed_days
from levyrecon.plans.report_load import load_report_tables
from levyrecon.schemas import CATEGORY_BY_DATE, CATEGORY_SUMMARY, LEVY_DETAIL
from levyrecon.sources.tables import LevyInputs, read_table
from levyrecon.streaming import ledger_stream as ls


def _counts(df):
    return {(r.output, r.week_date): r.row_count for r in df.collect()}


def _table_rows(spark, out_dir, name):
    return sorted(map(tuple, daily.read_outputs(spark, out_dir)[name].collect()), key=repr)


def test_daily_run_writes_outputs_and_reruns_replace_the_day(spark, scratch):
    inputs = golden_inputs(spark)
    first = _counts(daily.daily_levy_run(inputs, scratch, RUN_DATE))
    assert first == {
        ("levy_detail", RUN_DATE): 6,
        ("state_report", RUN_DATE): 3,
        ("category_by_date", RUN_DATE): 4,
        ("category_summary", RUN_DATE): 6,
    }
    before = {n: _table_rows(spark, scratch, n) for n in daily.OUTPUTS}
    assert _counts(daily.daily_levy_run(inputs, scratch, RUN_DATE)) == first
    assert {n: _table_rows(spark, scratch, n) for n in daily.OUTPUTS} == before


def test_rerun_with_empty_result_clears_the_day_and_keeps_other_days(spark, scratch):
    inputs = golden_inputs(spark)
    other_day = RUN_DATE - dt.timedelta(days=1)
    daily.daily_levy_run(inputs, scratch, other_day)
    daily.daily_levy_run(inputs, scratch, RUN_DATE)
    # The same bank with its levy register emptied: nothing can be traced any more.
    emptied = LevyInputs(**{**inputs.__dict__, "levy_register": inputs.levy_register.limit(0)})
    counts = _counts(daily.daily_levy_run(emptied, scratch, RUN_DATE))
    assert counts[("levy_detail", RUN_DATE)] == 0
    assert counts[("state_report", RUN_DATE)] == 0
    assert counts[("category_by_date", RUN_DATE)] == 0
    assert counts[("category_summary", RUN_DATE)] == 2  # the two merchant rows remain
    other = _counts(daily.output_counts(spark, scratch, RunDates.of(other_day)))
    assert other[("category_summary", other_day)] == 2


def test_backfill_resumes_without_repeats_or_gaps(spark, scratch):
    inputs = LevyInputs.from_dir(spark, tables("sf0.01"))
    days = RunDates.of("2023-11-17", "2023-11-22")
    whole = f"{scratch}/whole"
    expected = sorted(map(tuple, daily.levy_backfill(inputs, days, whole).collect()), key=repr)

    resumed = f"{scratch}/resumed"
    # A first attempt finishes two days, then stops part-way through a chunk it never records.
    daily.levy_backfill(inputs, RunDates.of("2023-11-17", "2023-11-18"), resumed)
    daily.run_levy_days(inputs, RunDates.of("2023-11-19", "2023-11-20"), resumed)
    assert completed_days(spark, daily.JobPaths(resumed).progress) == {dt.date(2023, 11, 17), dt.date(2023, 11, 18)}
    got = sorted(map(tuple, daily.levy_backfill(inputs, days, resumed).collect()), key=repr)
    assert got == expected
    assert _table_rows(spark, resumed, "levy_detail") == _table_rows(spark, whole, "levy_detail")
    assert len(completed_days(spark, daily.JobPaths(resumed).progress)) == 6


def test_backfill_redoes_days_after_a_change(spark, scratch):
    inputs, days = golden_inputs(spark), RunDates.of(RUN_DATE)

    def levy(inputs, cfg=DEFAULT_CONFIG):
        rows = daily.levy_backfill(inputs, days, scratch, cfg).collect()
        return sum(r.volume_txn for r in rows if not r.category.endswith("MERCHANT"))

    def records():
        return spark.read.parquet(daily.JobPaths(scratch).progress).count()

    assert levy(inputs) == levy(inputs) == 300
    assert records() == 1  # the second run found the day done
    assert levy(inputs, replace(DEFAULT_CONFIG, levy_amount=100)) == 600
    fewer = replace(inputs, ledger=inputs.ledger.where("tran_id <> 'T1'"))
    assert levy(fewer) == 250
    assert records() == 3


def test_queries_store_what_they_return(spark, scratch):
    names = [
        "charge_pairs", "register_match", "levy_detail", "state_report", "category_by_date",
        "category_summary",
    ]
    plan = LevyPlan(LevyInputs.from_dir(spark, tables("sf0.001")), RUN_DATE)
    computed = {n: getattr(plan, n) for n in names}
    for name in names:
        rows = computed[name]
        rows = rows if isinstance(rows, DataFrame) else rows()
        if name == "register_match":
            rows = rows.drop("week_date")
        expected = sorted(map(tuple, rows.collect()), key=repr)
        query = getattr(queries, name)
        earlier = query(spark, tables("sf0.001"), "2023-11-18", scratch)
        before = sorted(map(tuple, earlier.collect()), key=repr)
        for _ in range(2):
            stored = query(spark, tables("sf0.001"), RUN_DATE, scratch)
            assert stored.columns == rows.columns
            assert sorted(map(tuple, stored.collect()), key=repr) == expected
        assert sorted(map(tuple, earlier.collect()), key=repr) == before


def test_report_tables_take_the_rows_of_their_days_by_name(spark, scratch):
    database, days = f"reports_{uuid.uuid4().hex[:8]}", RunDates.of("2023-11-18", RUN_DATE)
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    schemas = {
        "levy_detail": LEVY_DETAIL,
        "category_by_date": CATEGORY_BY_DATE,
        "category_summary": CATEGORY_SUMMARY,
    }
    for name, schema in schemas.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields[::-1])
        spark.sql(
            f"CREATE TABLE {database}.{name} ({columns}) USING parquet PARTITIONED BY (week_date)"
        )
    for day in ("2023-11-17", "2023-11-18"):  # the second is in the range, and has no new rows
        spark.sql(
            f"INSERT INTO {database}.category_by_date (category, count_txn, week_date) "
            f"VALUES ('OLD', 7, DATE '{day}')"
        )
    inputs = golden_inputs(spark)
    for _ in range(2):
        totals = load_report_tables(inputs, days, database, f"{scratch}/stages").collect()
        got = {(r.table_name, r.week_date.day): (r.row_count, r.levy_amount) for r in totals}
        assert got[("levy_detail", 18)] == got[("category_by_date", 18)] == (0, 0)
        assert got[("levy_detail", 19)] == (6, 300)
        assert got[("category_by_date", 19)] == (4, 300)
        assert got[("category_summary", 18)][0] == 2 and got[("category_summary", 19)][0] == 6
    loaded = spark.table(f"{database}.levy_detail")
    expected = LevyPlan(inputs, RUN_DATE).levy_detail
    assert loaded.select(*expected.columns).exceptAll(expected).count() == 0
    assert spark.table(f"{database}.category_by_date").where("category = 'OLD'").count() == 1


def test_stream_ingest_survives_a_restart_and_keeps_each_leg_once(spark, scratch):
    delivered = read_table(spark, f"{tables('odd')}/ledger.parquet", "ledger")
    landing = f"{scratch}/landing"
    first, second = delivered.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{landing}/part1")
    # The second delivery repeats some legs of the first one, as a late resend would.
    second.unionByName(first.limit(200)).write.parquet(f"{landing}/part2")
    out = f"{scratch}/out"

    def run(subdir):
        stream = ls.ledger_file_stream(spark, f"{landing}/{subdir}")
        query = ls.start_ledger_ingest(
            stream, f"{out}/ledger", f"{out}/quarantine", f"{out}/_checkpoint_{subdir}"
        )
        ls.run_to_end(query)

    run("part1")
    run("part2")
    run("part2")  # a restart replays nothing new
    stored = spark.read.parquet(f"{out}/ledger")
    valid, _ = split_legs(delivered)
    key = ["bank_id", "tran_date", "tran_id", "part_tran_srl_num"]
    assert stored.count() == valid.select(*key).distinct().count()
    assert stored.groupBy(*key).count().where("count > 1").count() == 0


def test_levy_pool_stream_equals_the_batch_totals(spark, scratch):
    sample = tables("sf0.01")
    inputs = LevyInputs.from_dir(spark, sample)
    stream = ls.ledger_file_stream(spark, sample, "ledger*.parquet")
    totals = ls.levy_pool_daily_totals(stream, inputs.account_master)
    ls.run_to_end(ls.start_levy_pool_totals(totals, f"{scratch}/t", f"{scratch}/ck"))
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect()))
    batch = history.levy_pool_credits_by_day(
        inputs.ledger, inputs.account_master, None, DEFAULT_CONFIG
    )
    assert got == sorted(map(tuple, batch.collect()))


def test_levy_pool_totals_survive_a_restart_with_late_legs(spark, scratch):
    inputs = LevyInputs.from_dir(spark, tables("odd"))
    landing = f"{scratch}/landing"
    # The first delivery holds November; the second brings every other month, so it carries
    # legs of days earlier than those already counted (late legs) as well as later days.
    ledger = inputs.ledger
    first = ledger.where(F.month("tran_date") == 11)
    second = ledger.where(F.month("tran_date") != 11)
    first.write.parquet(f"{landing}/a")
    table, checkpoint = f"{scratch}/totals", f"{scratch}/ck"

    def run():
        stream = ls.ledger_file_stream(spark, landing, "*.parquet", recursive=True)
        totals = ls.levy_pool_daily_totals(stream, inputs.account_master)
        ls.run_to_end(ls.start_levy_pool_totals(totals, table, checkpoint))

    run()
    second.write.parquet(f"{landing}/b")
    run()  # a restart from the saved progress picks up only the new delivery
    got = sorted(map(tuple, spark.read.parquet(table).collect()))
    batch = history.levy_pool_credits_by_day(ledger, inputs.account_master, None, DEFAULT_CONFIG)
    assert got == sorted(map(tuple, batch.collect()))


def test_command_line_daily_run(spark, scratch):
    from levyrecon.__main__ import main

    main(["daily", "--tables", tables("sf0.001"), "--out", scratch, "--run-date", "2023-11-19"])
    counts = _counts(daily.output_counts(spark, scratch, RunDates.of("2023-11-19")))
    assert counts[("category_summary", dt.date(2023, 11, 19))] >= 2
    assert set(o for o, _ in counts) == set(daily.OUTPUTS)
