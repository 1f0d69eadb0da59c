"""The sales table: loaded from the wine ledger month by month, and ledger repair.

A month is one partition of the stored table and is always loaded whole, so a
load can be repeated, or start again after it broke off, without counting a
sale twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamis.plans.wine import ledger, sale_date
from tamis.session import stored, work_dir
from tamis.sources import catalog

SALES_COLUMNS = "nv BIGINT, nb BIGINT, sale_date DATE, lieu STRING, qte BIGINT, month DATE"
#: Each key of the ledger with the columns that depend on it.
ATTRIBUTES = {"nv": ["cru", "degre", "mill"], "nb": ["nom", "prenom", "type"], "lieu": ["region"]}


def distinct_sales(led: DataFrame) -> DataFrame:
    """The ledger's sales, each once, with the first day of their month.

    Purchases without a wine, client, place or readable date are left out.
    Entries that agree in everything but the way the date is written are one sale.
    """
    dated = led.select("nv", "nb", sale_date().alias("sale_date"), "lieu", "qte").dropna(subset=["nv", "nb", "sale_date", "lieu"])
    return dated.distinct().withColumn("month", F.trunc("sale_date", "month"))


def load_sales(spark: SparkSession, table: str, led: DataFrame) -> None:
    """Load every month of the ledger into the sales table, the oldest first."""
    path = work_dir(spark, "sales_by_month")
    distinct_sales(led).write.partitionBy("month").parquet(path)
    months = spark.read.schema(SALES_COLUMNS).parquet(path)
    for month, in months.select("month").distinct().orderBy("month").collect():
        catalog.load_partitions(spark, table, months.where(F.col("month") == month))


def monthly_growth(sales: DataFrame) -> DataFrame:
    """What each month added to the sales table, and how large the table was then."""
    per_month = sales.groupBy("month").agg(F.count(F.lit(1)).alias("n_sales"), F.coalesce(F.sum("qte"), F.lit(0)).alias("qte"))
    new = (sales.groupBy("nb").agg(F.min("month").alias("month"))
           .groupBy("month").agg(F.count(F.lit(1)).alias("new_clients")))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.join(new, "month", "left").select(
        "month", "n_sales", "qte", F.coalesce("new_clients", F.lit(0)).alias("new_clients"),
        F.sum("n_sales").over(so_far).alias("total_sales"))


def monthly_sales_load(spark: SparkSession, base_dir: str, table: str = "wine_sales") -> DataFrame:
    """Fill a new sales table from the ledger and report what each month brought."""
    catalog.create_partitioned_table(spark, table, SALES_COLUMNS, "month")
    load_sales(spark, table, ledger(spark, base_dir))
    return monthly_growth(spark.table(table))


def usual_values(led: DataFrame, key: str, column: str) -> DataFrame:
    """The value of ``column`` on most rows of each key; ties go to the one entered first."""
    counts = (led.where(F.col(key).isNotNull() & F.col(column).isNotNull()).groupBy(key, column)
              .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")))
    return counts.groupBy(key).agg(F.max_by(column, F.struct("n", -F.col("first"))).alias(f"usual_{column}"))


def repair(led: DataFrame) -> DataFrame:
    """The ledger with one set of attributes per wine, client and place, and ``n_changed``.

    ``changes`` lists what was replaced on each row.
    """
    repaired, changes = led, []
    for key, columns in ATTRIBUTES.items():
        for column in columns:
            repaired = repaired.join(usual_values(led, key, column), key, "left")
            right = F.coalesce(f"usual_{column}", column)
            changes.append(F.when(~right.eqNullSafe(F.col(column)), F.struct(
                F.lit(column).alias("column"), F.col(column).cast("string").alias("old"), right.cast("string").alias("new"))))
    right = {c: F.coalesce(f"usual_{c}", c).alias(c) for columns in ATTRIBUTES.values() for c in columns}
    return (repaired.withColumn("changes", F.array_compact(F.array(*changes)))
            .select(*[right.get(c, F.col(c)) for c in led.columns], F.size("changes").alias("n_changed"), "changes"))


def repair_wine_ledger(spark: SparkSession, base_dir: str, table: str = "wine_ledger_repaired") -> DataFrame:
    """Repair the ledger, store it as ``table`` and every change in ``<table>_log``."""
    repaired = stored(repair(ledger(spark, base_dir)), "repaired_ledger")
    log = repaired.select("line_no", F.explode("changes").alias("change")).select("line_no", "change.*")
    catalog.create_table(spark, f"{table}_log", log)
    catalog.create_table(spark, table, repaired.drop("n_changed", "changes"), not_null=["line_no"])
    columns = [c for columns in ATTRIBUTES.values() for c in columns]
    return repaired.select("line_no", *columns, "n_changed")


_DATE = "coalesce(try_strptime(dates, '%Y-%m-%d')::DATE, try_strptime(dates, '%d/%m/%Y')::DATE)"

MONTHLY_SALES_LOAD_SQL = f"""
WITH sales AS (SELECT DISTINCT nv, nb, {_DATE} AS sale_date, lieu, qte FROM wine_purchases
               WHERE nv IS NOT NULL AND nb IS NOT NULL AND lieu IS NOT NULL AND {_DATE} IS NOT NULL),
firsts AS (SELECT date_trunc('month', min(sale_date))::DATE AS month FROM sales GROUP BY nb)
SELECT month, n_sales, qte, (SELECT count(*) FROM firsts f WHERE f.month = m.month) AS new_clients,
       sum(n_sales) OVER (ORDER BY month)::BIGINT AS total_sales
FROM (SELECT date_trunc('month', sale_date)::DATE AS month, count(*) AS n_sales, coalesce(sum(qte), 0)::BIGINT AS qte
      FROM sales GROUP BY ALL) m
"""
