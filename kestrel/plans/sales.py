"""Store sales: order headers, detail lines and a calendar, as comma-separated text.

* headers  ``ordernumber,locationid,dateid`` (exactly 3 fields, kept as written)
* details  ``ordernumber,rownum,itemid,number,price,amount`` (exactly 6 fields;
  rownum and number are integers and price and amount finite decimals, after
  trimming spaces)
* calendar ``dateid`` plus 9 integers: years, theyear, month, day, weekday,
  week, quarter, period, halfmonth

Headers join details on ordernumber and the calendar on dateid, both by exact
text.  The calendar is small and fixed, so it is broadcast after a size check;
details are pre-aggregated per order before the header join wherever the
report does not need line-level columns.
"""

from __future__ import annotations

import logging
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.geomean import SQL_ARGUMENTS, geometric_mean, register_geometric_mean
from kestrel.functions.numbers import double_value, int_value
from kestrel.operators.ranking import ordinal, top_n_per_group
from kestrel.operators.scans import previous_sum
from kestrel.operators.sizing import bounded_broadcast
from kestrel.operators.stored import stored
from kestrel.plans.common import Parsed, field, split_fields
from kestrel.session import run_folder
from kestrel.sources.buckets import save_buckets
from kestrel.sources.files import read_table

log = logging.getLogger("kestrel")

CALENDAR_PARTS = ["years", "theyear", "month", "day", "weekday", "week", "quarter", "period",
                  "halfmonth"]


def parse_headers(lines: DataFrame) -> Parsed:
    f = split_fields(F.col("line"), ",")
    ok = F.size(f) == 3
    valid = lines.where(ok).select(field(f, 0).alias("ordernumber"),
                                   field(f, 1).alias("locationid"), field(f, 2).alias("dateid"))
    return Parsed(valid, lines.where(~ok).select("line"))


def parse_details(lines: DataFrame, *others: str) -> Parsed:
    """Typed detail lines, with the columns ``others`` of the lines, and the rejected lines."""
    f = split_fields(F.col("line"), ",")
    rownum, number = int_value(F.trim(field(f, 1))), int_value(F.trim(field(f, 3)))
    price, amount = double_value(F.trim(field(f, 4))), double_value(F.trim(field(f, 5)))
    ok = ((F.size(f) == 6) & rownum.isNotNull() & number.isNotNull()
          & price.isNotNull() & amount.isNotNull())
    typed = lines.select("line", field(f, 0).alias("ordernumber"), rownum.alias("rownum"),
                         field(f, 2).alias("itemid"), number.alias("number"),
                         price.alias("price"), amount.alias("amount"), *others,
                         F.coalesce(ok, F.lit(False)).alias("_ok"))
    return Parsed(typed.where("_ok").drop("line", "_ok"), typed.where(~F.col("_ok")).select("line"))


def parse_calendar(lines: DataFrame) -> Parsed:
    f = split_fields(F.col("line"), ",")
    parts = [int_value(F.trim(field(f, i + 1))).alias(name) for i, name in enumerate(CALENDAR_PARTS)]
    typed = lines.select("line", field(f, 0).alias("dateid"), *parts, (F.size(f) == 10).alias("_n"))
    ok = F.col("_n")
    for name in CALENDAR_PARTS:
        ok = ok & F.col(name).isNotNull()
    typed = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return Parsed(typed.where("_ok").drop("line", "_n", "_ok"),
                  typed.where(~F.col("_ok")).select("line"))


class SalesTables:
    """The three parsed inputs; malformed lines are dropped."""

    def __init__(self, header_lines: DataFrame, detail_lines: DataFrame, calendar_lines: DataFrame):
        self.headers = parse_headers(header_lines)
        self.details = parse_details(detail_lines)
        self.calendar = parse_calendar(calendar_lines)

    def in_buckets(self, prefix: str, folder: str, buckets: int = 200) -> SalesTables:
        """The same tables with headers and details stored in buckets by order number.

        They become the catalog tables ``<prefix>_headers`` and ``<prefix>_details``
        with their files under ``folder``.  Every later report then joins orders
        to their lines without a shuffle.
        """
        kept = copy(self)
        for name in ("headers", "details"):
            parsed = getattr(self, name)
            rows = save_buckets(parsed.valid, f"{prefix}_{name}", f"{folder}/{name}", "ordernumber", buckets)
            setattr(kept, name, Parsed(rows, parsed.rejected))
        return kept

    def dated_headers(self, how: str = "inner") -> DataFrame:
        """Headers with their calendar row (broadcast: the calendar is bounded)."""
        return self.headers.valid.join(bounded_broadcast(self.calendar.valid), "dateid", how)

    def lines(self) -> DataFrame:
        """Every detail line joined to its header and calendar row."""
        return self.details.valid.join(self.dated_headers(), "ordernumber")

    def order_totals(self) -> DataFrame:
        """Summed amount per order, joined to its header and calendar row.

        Details are summed per ordernumber before the join, so the join and the
        shuffle carry one row per order instead of one per line.
        """
        totals = self.details.valid.groupBy("ordernumber").agg(F.sum("amount").alias("revenue"))
        return totals.join(self.dated_headers(), "ordernumber")


def sales_by(tables: SalesTables, *keys: str) -> DataFrame:
    """Distinct orders and summed amount per ``keys`` of the joined sales."""
    return tables.order_totals().groupBy(*keys).agg(
        F.count_distinct("ordernumber").alias("orders"), F.sum("revenue").alias("revenue"))


def yearly_max_order(tables: SalesTables) -> DataFrame:
    per_order = tables.order_totals().groupBy("theyear", "ordernumber").agg(
        F.sum("revenue").alias("value"))
    return per_order.groupBy("theyear").agg(F.max("value").alias("max_amount"))


def top_items_per_year(tables: SalesTables, n: int = 5) -> DataFrame:
    per_item = tables.lines().groupBy("theyear", "itemid").agg(F.sum("amount").alias("revenue"))
    top = top_n_per_group(per_item, ["theyear"], [F.col("revenue").desc(), F.col("itemid").asc()],
                          n, "rank")
    return top.select("theyear", F.col("rank").cast("int").alias("rank"), "itemid", "revenue")


def bought_together(details: DataFrame, n: int = 5) -> DataFrame:
    """For every item the ``n`` items most often in the same order, for recommendations.

    An order holds an item once, however many lines name it.  confidence is the
    share of the item's orders that hold the companion too; lift divides it by
    the companion's share of all orders.
    """
    baskets = stored(details.select("ordernumber", "itemid").distinct(), "baskets")
    total = baskets.select("ordernumber").distinct().count()
    sizes = baskets.groupBy("itemid").agg(F.count(F.lit(1)).alias("orders"))
    others = baskets.withColumnRenamed("itemid", "companion")
    pairs = (baskets.join(others, "ordernumber").where("itemid != companion")
             .groupBy("itemid", "companion").agg(F.count(F.lit(1)).alias("orders_together")))
    top = top_n_per_group(pairs, ["itemid"], [F.col("orders_together").desc(), F.col("companion").asc()], n, "rank")
    confidence = F.col("orders_together") / F.col("orders")
    return (top.join(sizes, "itemid").join(sizes.toDF("companion", "companion_orders"), "companion")
            .select("itemid", "rank", "companion", "orders_together", confidence.alias("confidence"),
                    (confidence / (F.col("companion_orders") / total)).alias("lift")))


def item_revenue_classes(details: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """(itemid, revenue, position, class): items by falling revenue, in classes by the share that those before them make.

    An item is in class A while the items before it make less than ``a_share``
    percent of all revenue, then in B up to ``b_share``, then in C.
    """
    items = details.groupBy("itemid").agg(F.round(F.sum("amount") * 100).cast("bigint").alias("cents"))
    placed = stored(ordinal(items, [F.col("cents").desc(), F.col("itemid").asc()]), "items-by-revenue")
    total = F.lit(placed.agg(F.sum("cents")).first()[0]).cast("decimal(38,0)")
    share = F.col("before") * 100
    return previous_sum(placed, "position", "cents").select(
        "itemid", (F.col("cents") / 100).alias("revenue"), F.col("position").cast("int").alias("position"),
        F.when(share < total * a_share, "A").when(share < total * b_share, "B").otherwise("C").alias("class"))


SALES_LINE_COLUMNS = ["ordernumber", "locationid", "dateid", "theyear", "month", "quarter",
                      "weekday", "rownum", "itemid", "number", "price", "amount"]


def _tables(spark: SparkSession, base_dir: str) -> SalesTables:
    return SalesTables(read_table(spark, base_dir, "stock_headers"),
                       read_table(spark, base_dir, "stock_details"),
                       read_table(spark, base_dir, "calendar_days"))


def run_load_stock_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three typed tables and their quarantined lines; return typed details."""
    tables = _tables(spark, base_dir)
    out = run_folder(spark, "stock_tables")
    for name, parsed in (("headers", tables.headers), ("details", tables.details),
                         ("calendar", tables.calendar)):
        parsed.valid.write.mode("overwrite").parquet(f"{out}/{name}")
        n = parsed.quarantine(f"{out}/{name}_rejected")
        log.info("%s: %d malformed lines quarantined", name, n)
    return spark.read.parquet(f"{out}/details")


def run_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = _tables(spark, base_dir).lines().select(*SALES_LINE_COLUMNS)
    out = run_folder(spark, "sales_lines")
    joined.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_yearly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by(_tables(spark, base_dir), "theyear").orderBy("theyear")


def run_yearly_max_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_max_order(_tables(spark, base_dir))


def run_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by(_tables(spark, base_dir), "theyear", "month")


def run_quarterly_sales_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by(_tables(spark, base_dir), "locationid", "theyear", "quarter")


def run_yearly_sales_by_location(spark: SparkSession, base_dir: str, buckets: int = 8) -> DataFrame:
    """Orders and sales amount per store location and year, from order tables stored in buckets."""
    folder = run_folder(spark, "sales_buckets")
    prefix = folder.rsplit("/", 1)[1].replace("-", "_")
    return sales_by(_tables(spark, base_dir).in_buckets(prefix, folder, buckets), "locationid", "theyear")


def run_sales_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by(_tables(spark, base_dir), "weekday")


def run_top_items_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_items_per_year(_tables(spark, base_dir))


def run_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return bought_together(parse_details(read_table(spark, base_dir, "stock_details")).valid)


def run_left_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    dated = _tables(spark, base_dir).dated_headers("left")
    return dated.select("ordernumber", "locationid", "dateid", "theyear", "quarter")


def run_inner_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return _tables(spark, base_dir).dated_headers("inner").select("ordernumber", "theyear")


def field_check(lines: DataFrame, n_fields: int, types: dict[int, str]) -> DataFrame:
    """``(line, valid)``: exactly ``n_fields`` fields, each listed field well-formed
    for its type (``int``, ``float`` or ``double``; no spaces, finite values)."""
    from kestrel.functions.numbers import parses_as

    f = split_fields(F.col("line"), ",")
    ok = F.size(f) == n_fields
    for i, type_name in types.items():
        ok = ok & parses_as(field(f, i), type_name)
    return lines.select("line", F.coalesce(ok, F.lit(False)).alias("valid"))


DETAIL_NUMBER_TYPES = {1: "int", 3: "int", 4: "double", 5: "double"}


def run_validate_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check detail lines and write valid and rejected lines to separate folders."""
    checked = field_check(read_table(spark, base_dir, "stock_details"), 6, DETAIL_NUMBER_TYPES)
    out = run_folder(spark, "validated_details")
    checked.write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.parquet(out).select("line", F.col("valid").cast("boolean").alias("valid"))


def reconciliation(header_lines: DataFrame, detail_lines: DataFrame, calendar_lines: DataFrame) -> DataFrame:
    """One row per order and problem that keeps it out of the yearly sales or counts it more than once, with its amount."""
    dates = parse_calendar(calendar_lines).valid.groupBy("dateid").agg(F.count(F.lit(1)).alias("dates"))
    headers = (parse_headers(header_lines).valid.join(bounded_broadcast(dates), "dateid", "left").groupBy("ordernumber")
               .agg(F.count(F.lit(1)).alias("headers"), F.bool_or(F.isnull("dates")).alias("no_date"),
                    F.coalesce(F.bool_or(F.col("dates") > 1), F.lit(False)).alias("repeated_date")))
    copies = detail_lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
    details = (parse_details(copies, "copies").valid.groupBy("ordernumber")
               .agg(F.sum(F.col("amount") * F.col("copies")).alias("amount"), F.max("copies").alias("copies")))
    problems = {"no_details": F.isnull("copies"), "no_header": F.isnull("headers"), "no_date": F.col("no_date"),
                "repeated_date": F.col("repeated_date"), "repeated_header": F.col("headers") > 1, "repeated_detail": F.col("copies") > 1}
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in problems.items()]))
    return (headers.join(details, "ordernumber", "full")
            .select("ordernumber", F.explode(found).alias("problem"), F.coalesce("amount", F.lit(0.0)).alias("amount")))


def run_sales_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation(*[read_table(spark, base_dir, t) for t in ("stock_headers", "stock_details", "calendar_days")])


def run_geometric_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    details = parse_details(read_table(spark, base_dir, "stock_details")).valid
    return details.agg(geometric_mean(F.col("price")).alias("gm"))


def run_geometric_mean_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly geometric mean of line amounts through the SQL function ``gm``."""
    register_geometric_mean(spark, "gm")
    _tables(spark, base_dir).lines().createOrReplaceTempView("sales_lines")
    return spark.sql(f"SELECT theyear, gm({SQL_ARGUMENTS.format(x='amount')}) AS gm_amount FROM sales_lines GROUP BY theyear")


def run_item_revenue_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_revenue_classes(parse_details(read_table(spark, base_dir, "stock_details")).valid)
