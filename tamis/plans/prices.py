"""The price history of listings, kept as a table of validity periods.

A period also keeps the scrape days it rests on. A day that arrives late can so
split a period or move its start, and the table doesn't depend on the order in
which days arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis.session import read_table
from tamis.sources import catalog

HISTORY = ("listing_id bigint, valid_from date, valid_to date, price double, change_pct double, days array<date>")


def scraped_prices(listings: DataFrame) -> DataFrame:
    """``listing_id``, ``day`` and ``price`` of every scrape with a real date and a plain price above 0."""
    day = F.when(F.col("last_scraped").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("last_scraped", "yyyy-MM-dd"))
    text = F.regexp_replace("price", "[$,]", "")
    price = F.when(text.rlike(r"^[0-9]+([.][0-9]+)?\z"), text.try_cast("double"))
    return listings.select("listing_id", day.alias("day"), price.alias("price")).where("day is not null and price > 0")


def take_in(history: DataFrame, scrapes: DataFrame) -> DataFrame:
    """The history with further scrapes in it, whatever their days.

    Of several prices of a listing on one day the lowest counts, also when they
    arrive at different times.
    """
    known = history.select("listing_id", F.explode("days").alias("day"), "price")
    daily = known.unionByName(scrapes).groupBy("listing_id", "day").agg(F.min("price").alias("price"))
    in_order = Window.partitionBy("listing_id").orderBy("day")
    starts = F.coalesce((F.col("price") != F.lag("price").over(in_order)).cast("int"), F.lit(1))
    periods = (daily.withColumn("starts", starts).withColumn("nth", F.sum("starts").over(in_order))
               .groupBy("listing_id", "nth").agg(F.min("day").alias("valid_from"), F.first("price").alias("price"),
                                                 F.sort_array(F.collect_list("day")).alias("days")))
    by_start = Window.partitionBy("listing_id").orderBy("valid_from")
    return periods.select("listing_id", "valid_from", F.lead("valid_from").over(by_start).alias("valid_to"), "price",
                          (100 * (F.col("price") / F.lag("price").over(by_start) - 1)).alias("change_pct"), "days")


def update_history(spark: SparkSession, table: str, scrapes: DataFrame) -> DataFrame:
    """Take scrapes into the stored history, which is created if it doesn't exist yet."""
    if not spark.catalog.tableExists(table):
        catalog.create_table(spark, table, spark.createDataFrame([], HISTORY), key=["listing_id", "valid_from"])
    return catalog.write_version(spark, table, take_in(spark.table(table), scrapes))


def listing_price_history(spark: SparkSession, base_dir: str, table: str = "listing_prices") -> DataFrame:
    """A new price history from all scrapes of the listings."""
    catalog.drop_table(spark, table)
    history = update_history(spark, table, scraped_prices(read_table(spark, base_dir, "listings")))
    return history.drop("days")


LISTING_PRICE_HISTORY_SQL = """
WITH daily AS (
  SELECT listing_id, try_strptime(last_scraped, '%Y-%m-%d')::DATE AS day,
         min(replace(replace(price, '$', ''), ',', '')::DOUBLE) AS price
  FROM listings
  WHERE regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(last_scraped, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(replace(replace(price, '$', ''), ',', ''), '[0-9]+([.][0-9]+)?')
    AND try_cast(replace(replace(price, '$', ''), ',', '') AS DOUBLE) > 0
  GROUP BY ALL),
marked AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY day) AS before FROM daily)
SELECT listing_id, day AS valid_from, lead(day) OVER w AS valid_to, price, 100 * (price / lag(price) OVER w - 1) AS change_pct
FROM marked WHERE before IS DISTINCT FROM price
WINDOW w AS (PARTITION BY listing_id ORDER BY day)
"""
