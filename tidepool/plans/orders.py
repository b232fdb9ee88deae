"""Jobs over the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.numeric import is_prime
from tidepool.sources.tables import load_table

ORDER_VALUE_TOTALS_SQL = """
SELECT n_name AS nation, o_orderpriority AS priority, year(o_orderdate)::INT AS year,
       grouping(n_name) = 0 AS by_nation, grouping(o_orderpriority) = 0 AS by_priority,
       grouping(year(o_orderdate)::INT) = 0 AS by_year, count(*) AS orders, sum(o_totalprice) AS value
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
GROUP BY CUBE (n_name, o_orderpriority, year(o_orderdate)::INT)
"""


def prime_count(spark: SparkSession, data_dir: str, column: str = "o_orderkey") -> DataFrame:
    """How many rows of ``orders`` have a prime number in an integer column."""
    orders = load_table(spark, data_dir, "orders", [column])
    return orders.agg(F.count_if(is_prime(column)).alias("n"))


def order_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values by customer nation, priority and year, with every subtotal and the grand total.

    The orders are summed once, by all three columns; the other seven levels add up those few
    sums. ``by_nation``, ``by_priority`` and ``by_year`` tell which columns a total is by, so an
    unknown nation stays apart from a total over all nations.
    """
    orders = load_table(spark, data_dir, "orders", ["o_custkey", "o_orderpriority", "o_orderdate", "o_totalprice"])
    customers = load_table(spark, data_dir, "customer", ["c_custkey", "c_nationkey"])
    nations = load_table(spark, data_dir, "nation").groupBy("n_nationkey").agg(F.min("n_name").alias("nation"))
    of_customer = customers.join(nations, customers["c_nationkey"] == nations["n_nationkey"]).select("c_custkey", "nation")
    finest = (
        orders.join(of_customer, orders["o_custkey"] == of_customer["c_custkey"], "left")
        .groupBy("nation", F.col("o_orderpriority").alias("priority"), F.year("o_orderdate").alias("year"))
        .agg(F.count("*").alias("orders"), F.sum("o_totalprice").alias("value"))
    )
    return finest.cube("nation", "priority", "year").agg(
        *((F.grouping(c) == 0).alias(f"by_{c}") for c in ("nation", "priority", "year")),
        F.sum("orders").alias("orders"), F.sum("value").alias("value"),
    )
