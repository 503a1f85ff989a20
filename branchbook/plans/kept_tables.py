"""Tables kept from one weekly run to the next, each extended by a run's own rows.

Both kinds live in a :class:`~branchbook.sinks.store.RunStore`, under the run time.
Adding a run writes what that run changes and nothing else, and adding it again
replaces its own part.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.functions.dates import ts_literal
from branchbook.session import output_root
from branchbook.sinks.store import RunStore
from branchbook.sources.loader import open_source


KEY_FORMAT = "%Y-%m-%dT%H%M%S.%f"


def moment_key(as_of: dt.datetime) -> str:
    """Run time as a key that sorts by time and can stand in a path."""
    return as_of.strftime(KEY_FORMAT)


def run_times(order_history: DataFrame) -> list[dt.datetime]:
    """The run times in the table, oldest first: one for each week."""
    return [r.as_of for r in order_history.select("as_of").distinct().orderBy("as_of").collect()]


def rows_of_run(order_history: DataFrame, as_of: dt.datetime) -> DataFrame:
    return order_history.where(F.col("as_of") == ts_literal(as_of)).dropDuplicates(["order_no"]).drop("as_of")


# ---------------------------------------------------------------- periods of unchanged order state


class OrderPeriods:
    """The history of open orders as periods in which nothing about an order changed.

    Every run keeps the periods that it ended (``closed``) and those that go on
    (``open``), and names the run before it.  All periods are the ``closed`` ones of
    the newest run and of all before it, with the newest run's ``open`` ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = RunStore(spark, root, "order_periods")

    def build(self, order_history: DataFrame) -> None:
        """Start anew from all runs of the table at once."""
        in_time = Window.orderBy("as_of")
        runs = order_history.select("as_of").distinct().select(
            "as_of", F.lag("as_of").over(in_time).alias("run_before"), F.lead("as_of").over(in_time).alias("run_after")
        )
        columns = [c for c in order_history.columns if c not in ("as_of", "order_no")]
        of_order = Window.partitionBy("order_no").orderBy("as_of")
        before = F.lag(F.struct(F.col("as_of"), F.struct(*columns).alias("state"))).over(of_order)
        goes_on = (F.col("before.as_of") == F.col("run_before")) & F.col("before.state").eqNullSafe(F.struct(*columns))
        numbered = (
            order_history.dropDuplicates(["as_of", "order_no"]).join(runs, "as_of").withColumn("before", before)
            .withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(of_order))
        )
        periods = numbered.groupBy("order_no", "period").agg(
            F.min("as_of").alias("valid_from"), F.max_by("run_after", "as_of").alias("valid_to"),
            F.first(F.struct(*columns)).alias("state"),
        ).select("order_no", "valid_from", "valid_to", "state.*")
        attempt = self.store.begin(moment_key(run_times(order_history)[-1]))
        attempt.write("closed", periods.where("valid_to is not null"))
        attempt.write("open", periods.where("valid_to is null"))
        attempt.commit()

    def extend(self, orders: DataFrame, as_of: dt.datetime) -> None:
        """Add the open orders of one run; the newest run may be added again."""
        key, published = moment_key(as_of), self.store.published()
        newest = max(published)
        if key < newest:
            raise ValueError(f"the run of {as_of} is older than the newest one kept, {newest}")
        if key == newest and published[key]["label"] is None:
            return  # built together with the runs before it
        earlier = published[key]["label"] if key == newest else newest
        columns = [c for c in orders.columns if c != "order_no"]
        then = self.store.read("open", earlier, published[earlier]).select(
            "order_no", F.struct("valid_from", F.struct(*columns).alias("state")).alias("then")
        )
        both = then.join(orders.select("order_no", F.struct(*columns).alias("now")), "order_no", "full_outer")
        same = F.col("then.state").eqNullSafe(F.col("now"))
        end = ts_literal(as_of)
        attempt = self.store.begin(key, label=earlier)
        attempt.write("closed", both.where(F.col("then").isNotNull() & ~same).select(
            "order_no", "then.valid_from", end.alias("valid_to"), "then.state.*"
        ))
        attempt.write("open", both.where("now is not null").select(
            "order_no", F.when(same, F.col("then.valid_from")).otherwise(end).alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"), "now.*",
        ))
        attempt.commit()

    def read(self) -> DataFrame:
        """All periods."""
        published = self.store.published()
        key = max(published)
        periods = self.store.read("open", key, published[key])
        while key is not None:
            periods = periods.unionByName(self.store.read("closed", key, published[key]))
            key = published[key]["label"]
        return periods


# ---------------------------------------------------------------- distinct customers over any weeks


class CustomerSketches:
    """A small summary of each run's customers per branch, from which any range of runs is answered."""

    def __init__(self, spark: SparkSession, root: str, precision: int = 14):
        self.store = RunStore(spark, root, "customers")
        self.precision = precision  # 2 ** precision registers: a standard error of 0.8% for 14

    def add(self, orders: DataFrame, as_of: dt.datetime) -> None:
        attempt = self.store.begin(moment_key(as_of))
        attempt.write("customers", orders.groupBy("location_id").agg(
            F.hll_sketch_agg("customer_name", self.precision).alias("sketch")
        ).withColumn("as_of", ts_literal(as_of)))
        attempt.commit()

    def over_ranges(self) -> DataFrame:
        """(location_id, first_as_of, last_as_of, distinct_customers) for every range of runs.

        From each first run on, a branch's summaries are merged one after another.  An
        estimate holds until the next run in which the branch has orders.
        """
        kept = None
        for key, commit in self.store.published().items():
            run = self.store.read("customers", key, commit)
            kept = run if kept is None else kept.unionByName(run)
        moments = [ts_literal(dt.datetime.strptime(key, KEY_FORMAT)) for key in self.store.run_keys()]
        kept = kept.withColumn("runs", F.array(*moments))

        def runs(keep) -> Column:
            return F.explode(F.filter("runs", keep))

        onward = Window.partitionBy("location_id", "first_as_of").orderBy("as_of")
        merged = kept.withColumn("first_as_of", runs(lambda run: run <= F.col("as_of"))).select(
            "location_id", "first_as_of", "as_of", "runs", F.lead("as_of").over(onward).alias("until"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(onward)).cast("double").alias("distinct_customers"),
        )
        covered = runs(lambda run: (run >= F.col("as_of")) & (F.col("until").isNull() | (run < F.col("until"))))
        return merged.select("location_id", "first_as_of", covered.alias("last_as_of"), "distinct_customers")


# ---------------------------------------------------------------- jobs over a folder of extracts


def _kept_root(spark: SparkSession, source_dir: str) -> str:
    return output_root(spark, "kept", hashlib.sha1(source_dir.encode()).hexdigest()[:12])


def run_order_state_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the folder's kept periods up to date and return them.

    The first call builds them from all runs but the newest two.  Runs not kept yet are
    then added one by one, and the newest once more, which changes nothing.  Without any
    run there are no periods, and nothing is kept.
    """
    columns = [
        "order_no", "valid_from", "valid_to", "location_id", "prefix", "customer_name", "created_by",
        "salesrep", "po_no", "job_name", "order_date", "open_value",
    ]
    history = open_source(spark, source_dir).order_history
    periods = OrderPeriods(spark, _kept_root(spark, source_dir))
    times = run_times(history)
    if not times:
        return history.withColumns({"valid_from": F.col("as_of"), "valid_to": F.col("as_of")}).select(columns)
    if not periods.store.run_keys():
        periods.build(history.where(F.col("as_of") <= ts_literal((times[:-2] or times[:1])[-1])))
    newest = periods.store.run_keys()[-1]
    for as_of in [*[t for t in times if moment_key(t) > newest], times[-1]]:
        periods.extend(rows_of_run(history, as_of), as_of)
    return periods.read().select(columns)


def run_customers_over_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the runs that are not summarised yet, each from its own orders, and answer all ranges.

    Without any run there are no ranges.
    """
    history = open_source(spark, source_dir).order_history
    sketches = CustomerSketches(spark, _kept_root(spark, source_dir))
    known, times = set(sketches.store.run_keys()), run_times(history)
    if not times:
        return history.select(
            "location_id", F.col("as_of").alias("first_as_of"), F.col("as_of").alias("last_as_of"),
            F.lit(0.0).alias("distinct_customers"),
        )
    for as_of in times:
        if moment_key(as_of) not in known:
            sketches.add(rows_of_run(history, as_of), as_of)
    return sketches.over_ranges()
