"""Reports over the shop's orders and their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import ordered
from statframe.sources import tables


def _finite(value: Column) -> Column:
    """The value, or 0 where it is NULL, NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def running_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """All orders by date with their place and the running total of their value; orders without a date come last."""
    orders = tables.read_table(spark, folder, "orders", ["o_orderkey", "o_orderdate", "o_totalprice"])
    valued = orders.withColumn("one", F.lit(1)).withColumn("value", _finite(F.col("o_totalprice").cast("double")))
    sequence = [F.col("o_orderdate").asc_nulls_last(), "o_orderkey"]
    return ordered.running(valued, sequence, sums={"position": "one", "running_value": "value"}).drop("one", "value")


RUNNING_ORDER_VALUE_SQL = """
SELECT o_orderkey, o_orderdate, o_totalprice, row_number() OVER w AS position,
       sum(CASE WHEN isfinite(o_totalprice) THEN o_totalprice ELSE 0 END) OVER w AS running_value
FROM orders WINDOW w AS (ORDER BY o_orderdate NULLS LAST, o_orderkey ROWS UNBOUNDED PRECEDING)
"""


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by region, brand and order year, with all subtotals and the grand total.

    Flags tell a subtotal from a missing attribute. The lines are added up per
    region, brand and year first; only those few sums enter the eight groupings.
    """
    read = lambda name, *columns: tables.read_table(spark, folder, name, list(columns))
    named = lambda df, key, name: df.groupBy(key).agg(F.min(name).alias(name))
    regions = named(read("region", "r_regionkey", "r_name"), "r_regionkey", "r_name")
    nations = named(read("nation", "n_nationkey", "n_regionkey"), "n_nationkey", "n_regionkey")
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", F.col("r_name").alias("region"))
    customers = read("customer", "c_custkey", "c_nationkey").join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left").select("c_custkey", "region")
    orders = read("orders", "o_orderkey", "o_custkey", "o_orderdate").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
    orders = orders.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left").select("o_orderkey", "region", "order_year")
    parts = read("part", "p_partkey", "p_brand").select("p_partkey", F.col("p_brand").alias("brand"))
    price, discount = (F.col(c).cast("double") for c in ("l_extendedprice", "l_discount"))
    finite = (F.abs(price) < float("inf")) & (F.abs(discount) < float("inf"))
    lines = read("lineitem", "l_orderkey", "l_partkey", "l_extendedprice", "l_discount").select(
        "l_orderkey", "l_partkey", F.when(finite, price * (1 - discount)).otherwise(0.0).alias("revenue"))
    attributes = ["region", "brand", "order_year"]
    cells = (lines.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left").join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
             .groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sum")))
    flags = [(F.grouping(c) == 1).alias(f) for c, f in zip(attributes, ("all_regions", "all_brands", "all_years"))]
    cube = cells.cube(*attributes).agg(*flags, F.sum("n").alias("n_lines"), F.sum("sum").alias("revenue"))
    return cube.where(F.col("n_lines").isNotNull())


REVENUE_CUBE_SQL = """
WITH r AS (SELECT r_regionkey, min(r_name) AS r_name FROM region GROUP BY 1),
n AS (SELECT n_nationkey, min(n_regionkey) AS n_regionkey FROM nation GROUP BY 1),
l AS (SELECT r_name AS region, p_brand AS brand, CAST(year(o_orderdate) AS INTEGER) AS order_year,
             CASE WHEN isfinite(l_extendedprice) AND isfinite(l_discount) THEN l_extendedprice * (1 - l_discount) ELSE 0 END AS v
      FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
      LEFT JOIN n ON c_nationkey = n_nationkey LEFT JOIN r ON n_regionkey = r_regionkey LEFT JOIN part ON l_partkey = p_partkey)
SELECT region, brand, order_year, grouping(region) = 1, grouping(brand) = 1, grouping(order_year) = 1, count(*), sum(v)
FROM l GROUP BY CUBE (region, brand, order_year) HAVING count(*) > 0
"""
