"""What customers ask for together, have ordered since, and under which spellings of their name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchbook.config import WEEKLY, ReportSettings
from branchbook.plans.sales import branch_quote_lines, typed_order_lines
from branchbook.sources.loader import open_source

# ---------------------------------------------------------------- items quoted together


def items_quoted_together(quote_lines: DataFrame, least_quotes: int = 5) -> DataFrame:
    """Pairs of items that stand in the same quotes more often than chance would have it.

    An item in fewer than ``least_quotes`` quotes can't be part of a pair that frequent,
    so such items go before any pairs are made.
    """
    items = quote_lines.select("order_no", "item_id").distinct()
    quotes = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("quotes")).where(F.col("quotes") >= least_quotes)
    frequent = items.join(quotes, "item_id", "left_semi")
    left = frequent.withColumnRenamed("item_id", "item_a")
    right = frequent.withColumnRenamed("item_id", "item_b")
    pairs = (
        left.join(right, "order_no").where("item_a < item_b")
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("quote_count")).where(F.col("quote_count") >= least_quotes)
    )
    every = quote_lines.agg(F.countDistinct("order_no")).scalar()
    expected = F.col("quotes_a") * F.col("quotes_b")
    return (
        pairs.join(quotes.toDF("item_a", "quotes_a"), "item_a").join(quotes.toDF("item_b", "quotes_b"), "item_b")
        .where(F.col("quote_count") * every > expected)
        .select("item_a", "item_b", "quote_count", "quotes_a", "quotes_b", (F.col("quote_count") * every / expected).alias("lift"))
    )


# ---------------------------------------------------------------- names spelled alike

EDITS = 2


def _piece_bounds(length: Column, piece: Column) -> tuple[Column, Column]:
    """Start and width of one of the ``EDITS + 1`` pieces that a name of this length is cut into."""
    start = F.floor(length * piece / (EDITS + 1)).cast("int")
    return start, F.floor(length * (piece + 1) / (EDITS + 1)).cast("int") - start


def customer_name_matches(quote_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Pairs of customer names that at most two single-character edits turn into each other.

    Outer spaces and the case of A-Z don't count as edits.  A name is cut into three
    pieces.  Two edits leave at least one piece whole, moved by two places at most, so
    only names that share such a piece are compared.  Very short names have empty
    pieces and meet all others of about their length.
    """
    counted = (
        quote_lines.select("customer_name").unionAll(order_lines.select("customer_name")).where("customer_name is not null")
        .groupBy("customer_name").agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("plain", F.translate(F.trim("customer_name"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    ).checkpoint()
    plain = counted.select("plain").distinct().withColumn("length", F.length("plain"))
    pieces = plain.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(EDITS))))
    start, width = _piece_bounds(F.col("length"), F.col("piece"))
    cut = pieces.select(F.col("plain").alias("short"), "length", "piece", F.substring("plain", start + 1, width).alias("part"))

    # The longer name of a pair offers every part that may be a piece of the shorter one.
    lengths = F.sequence(F.greatest(F.col("length") - EDITS, F.lit(0)), F.col("length"))
    offers = pieces.select(F.col("plain").alias("long"), "piece", F.explode(lengths).alias("length"))
    start, width = _piece_bounds(F.col("length"), F.col("piece"))
    places = F.sequence(F.greatest(start - EDITS, F.lit(0)), start + EDITS)
    offers = offers.select("long", "length", "piece", width.alias("width"), F.explode(places).alias("place")).select(
        "long", "length", "piece", F.substring("long", F.col("place") + 1, F.col("width")).alias("part")
    ).distinct()
    distance = F.levenshtein("short", "long", EDITS)
    alike = (
        cut.join(offers, ["length", "piece", "part"]).where((F.length("long") > F.length("short")) | (F.col("long") > F.col("short")))
        .withColumn("distance", distance).where("distance >= 0").select("short", "long", "distance").distinct()
    )
    same = plain.select(F.col("plain").alias("short"), F.col("plain").alias("long"), F.lit(0).alias("distance"))
    one = counted.select(F.col("plain").alias("short"), F.struct(F.col("customer_name").alias("name"), "lines").alias("one"))
    two = counted.select(F.col("plain").alias("long"), F.struct(F.col("customer_name").alias("name"), "lines").alias("two"))
    pairs = alike.unionByName(same).join(one, "short").join(two, "long").where("distance > 0 or one.name < two.name")
    a, b = F.least("one", "two"), F.greatest("one", "two")
    return pairs.select(a["name"].alias("name_a"), b["name"].alias("name_b"), "distance", a["lines"].alias("lines_a"), b["lines"].alias("lines_b"))


# ---------------------------------------------------------------- quotes that were ordered since


def quotes_already_ordered(quote_lines: DataFrame, order_lines: DataFrame, settings: ReportSettings = WEEKLY) -> DataFrame:
    """Open branch quote lines whose customer has ordered the same item there since.

    Orders are added up backwards in time, once for each branch, customer and item, and
    every quote date takes the sum from its day on.  No quote line meets an order line,
    so a customer with many of both costs no more than their number.
    """
    same = ["location_id", "customer_id", "item_id"]
    quotes = branch_quote_lines(quote_lines, settings).where("open_value > 0").dropDuplicates(["order_no", "line_no"])
    lines = typed_order_lines(order_lines.dropDuplicates(["order_no", "line_no"])).where("order_date is not null")
    # An order answers all quotes up to its latest line, so it is counted there.
    orders = (
        lines.groupBy(*same, "order_no", "order_date").agg(F.sum("qty_ordered").alias("qty"))
        .withColumn("latest", F.col("order_date") == F.max("order_date").over(Window.partitionBy(*same, "order_no")))
        .groupBy(*same, F.col("order_date").alias("moment"))
        .agg(F.sum("qty").alias("qty"), F.count_if("latest").alias("orders"), F.min("order_date").alias("ordered"))
    )
    dates = quotes.select(*same, F.col("order_date").alias("moment")).distinct()
    onward = Window.partitionBy(*same).orderBy(F.desc("moment")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = (
        dates.withColumn("is_quote", F.lit(True)).unionByName(orders, allowMissingColumns=True)
        .select(
            *same, F.col("moment").alias("order_date"), "is_quote",
            F.coalesce(F.sum("qty").over(onward), F.lit(0)).cast("decimal(29,4)").alias("ordered_qty"),
            F.sum("orders").over(onward).alias("order_count"), F.min("ordered").over(onward).alias("first_ordered"),
        )
        .where("is_quote and order_count > 0").drop("is_quote")
    )
    return quotes.join(since, [*same, "order_date"]).select(
        "order_no", "line_no", "location_id", "customer_id", "created_by", "item_id", "open_value",
        F.col("qty_ordered").alias("quoted_qty"), "ordered_qty", "order_count", "first_ordered",
    )


# ---------------------------------------------------------------- jobs over a folder of extracts


def run_items_quoted_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_quoted_together(open_source(spark, source_dir).quote_lines)


def run_customer_name_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_source(spark, source_dir)
    return customer_name_matches(src.quote_lines, src.order_lines)


def run_quotes_already_ordered(spark: SparkSession, source_dir: str, settings: ReportSettings = WEEKLY) -> DataFrame:
    src = open_source(spark, source_dir)
    return quotes_already_ordered(src.quote_lines, src.order_lines, settings)
