"""Tables extended run by run: equal to a build at once, and unharmed by a repeated run."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from branchbook.plans import kept_tables, kept_tables_sql, runs, runs_sql
from branchbook.plans.kept_tables import CustomerSketches, OrderPeriods, moment_key, rows_of_run, run_times
from branchbook.sinks.store import RunStore
from branchbook.sources.loader import ErpSource
from branchbook.streaming import tables, tables_sql
from reference import compare, duck_connection


@pytest.fixture()
def root(scratch):
    return os.path.join(scratch, "kept-" + uuid.uuid4().hex[:8])


def rows_of(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


def some_weeks(spark, data_root, weeks):
    history = ErpSource(spark, os.path.join(data_root, "sf0.001")).table("order_history")
    times = run_times(history)[:weeks]
    return history.where(F.col("as_of") <= times[-1]), times


def test_periods_run_by_run_equal_a_build_at_once(spark, data_root, root):
    history, times = some_weeks(spark, data_root, 6)
    at_once = OrderPeriods(spark, root + "-at-once")
    at_once.build(history)
    by_run = OrderPeriods(spark, root)
    by_run.build(history.where(F.col("as_of") == times[0]))
    for as_of in times[1:]:
        by_run.extend(rows_of_run(history, as_of), as_of)
    expected = rows_of(at_once.read())
    assert rows_of(by_run.read()) == expected
    for periods in (by_run, at_once):
        periods.extend(rows_of_run(history, times[-1]), times[-1])
        assert rows_of(periods.read()) == expected
    with pytest.raises(ValueError, match="older"):
        by_run.extend(rows_of_run(history, times[0]), times[0])


@pytest.mark.parametrize("job", [kept_tables.run_order_state_periods, kept_tables.run_customers_over_weeks])
def test_jobs_start_before_the_first_weekly_run(spark, data_root, root, job):
    history, _ = some_weeks(spark, data_root, 1)
    history.limit(0).write.parquet(f"{root}/order_history.parquet")
    before = job(spark, root)
    assert before.count() == 0
    history.write.mode("append").parquet(f"{root}/order_history.parquet")
    after = job(spark, root)
    assert after.count() > 0
    assert after.dtypes == before.dtypes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    duck = duck_connection(path)
    for job, sql in (
        (kept_tables.run_order_state_periods, kept_tables_sql.ORDER_STATE_PERIODS_SQL),
        (runs.run_replenishment, runs_sql.REPLENISHMENT_SQL),
        (tables.run_order_book_stream, tables_sql.ORDER_BOOK_STREAM_SQL),
    ):
        ok, msg = compare(job(spark, path), duck, sql)
        assert ok, f"{job.__name__}: {msg}"


def test_distinct_customers_of_every_range(spark, data_root, root):
    history, times = some_weeks(spark, data_root, 5)
    history = history.where((F.col("location_id") != 10002) | (F.col("as_of") == times[2]))  # a branch with one run
    sketches = CustomerSketches(spark, root)
    for as_of in times[:4]:
        sketches.add(rows_of_run(history, as_of), as_of)
    earlier = rows_of(sketches.over_ranges())
    for as_of in (times[4], times[4]):
        sketches.add(rows_of_run(history, as_of), as_of)
    found = {(r.location_id, r.first_as_of, r.last_as_of): r.distinct_customers for r in sketches.over_ranges().collect()}
    names = {}
    for r in history.collect():
        for i, first in enumerate(times):
            for last in times[i:]:
                if first <= r.as_of <= last:
                    names.setdefault((r.location_id, first, last), set()).add(r.customer_name)
    assert found.keys() == names.keys()
    assert all(abs(found[k] - len(names[k])) <= 0.05 * len(names[k]) for k in names)
    # A further run leaves the answers for earlier ranges as they were.
    assert rows_of(sketches.over_ranges().where(F.col("last_as_of") < times[4])) == earlier


def test_repeated_replenishment_replaces_both_plans(spark, data_root, root):
    source = ErpSource(spark, os.path.join(data_root, "sf0.001"))
    first = rows_of(runs.replenishment_run(spark, source, root))
    assert rows_of(runs.replenishment_run(spark, source, root)) == first
    store = RunStore(spark, root, runs.REPLENISHMENT)
    assert store.run_keys() == ["2025-01-08"] and store.superseded().count() == 1


def test_order_book_in_any_order_of_arrival(spark, data_root, root):
    history = ErpSource(spark, os.path.join(data_root, "sf0.001")).table("order_history")
    want = rows_of(tables.finish_order_book(tables.order_book_totals(history)))
    watched = f"{root}/incoming"
    newest_first = history.withColumn("turn", F.dense_rank().over(tables.Window.orderBy(F.desc("as_of"))) % 3)
    for turn in (1, 0, 2, 1):  # the newest run comes first, and once more at the end
        newest_first.where(F.col("turn") == turn).drop("turn").coalesce(1).write.mode("append").parquet(watched)
        got = tables.order_book_stream(spark, watched, f"{root}/state", max_files_per_trigger=1)
    assert rows_of(got) == want


def test_moment_keys_sort_by_time():
    import datetime as dt

    times = [dt.datetime(2024, 12, 31, 23, 59), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 0, 5)]
    assert sorted(map(moment_key, times)) == [moment_key(t) for t in times]
