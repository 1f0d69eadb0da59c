"""Jobs over product rows and their lookups: address blocks, countries, rates.

A product's currency is the one stated in its price text, else the first
currency of the country its IP address belongs to; prices are then converted
to euros and ingredient text becomes a sorted set of terms. The lookups are
small fixed tables, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions import cleaning as C
from tamis.functions import text as T
from tamis.functions.geo import ipv4_number
from tamis.operators import enrich as E
from tamis.operators import ordering as O
from tamis.operators import relational as R
from tamis.operators.text import term_rows
from tamis.session import read_table, work_dir

# Filler words removed from ingredient text.
INGREDIENT_STOP_TERMS = ("and", "may", "contains", "contain", "ingredients")
CLOSEST_PAIRS = 10


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def with_ip_country(products: DataFrame, blocks: DataFrame) -> DataFrame:
    numbered = products.withColumn("ip_number", ipv4_number("ip_address"))
    return E.range_lookup(numbered, "ip_number", blocks, "ip_from", "ip_to", ["country"],
                          tie="block_id")


def ip_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country of each product's IPv4 address (lowest block id on overlap)."""
    out = with_ip_country(_t(spark, base_dir, "products"), _t(spark, base_dir, "ip_blocks"))
    return out.select("product_id", "ip_number", "country")


def with_currency(products: DataFrame, blocks: DataFrame, countries: DataFrame) -> DataFrame:
    """Products with a resolved currency (stated first, else from the IP country)."""
    located = with_ip_country(products, blocks)
    firsts = countries.select(F.col("country").alias("_c"),
                              E.first_of_list(F.col("currencies")).alias("_first"))
    joined = located.join(firsts, F.col("country") == F.col("_c"), "left")
    stated = C.stated_code("price")
    return (joined.withColumn("_stated", stated)
            .withColumn("currency", F.coalesce(F.col("_stated"), F.col("_first")))
            .withColumn("inferred", F.col("_stated").isNull())
            .where(F.col("currency").isNotNull())
            .drop("_c", "_first", "_stated"))


def infer_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency of each product; products with none are left out."""
    out = with_currency(_t(spark, base_dir, "products"), _t(spark, base_dir, "ip_blocks"),
                        _t(spark, base_dir, "country_ref"))
    return out.select("product_id", "currency", "inferred")


def clean(products: DataFrame, blocks: DataFrame, countries: DataFrame, rates: DataFrame
          ) -> DataFrame:
    cur = with_currency(products, blocks, countries)
    cur = cur.withColumn("amount", C.to_double(C.before_first("price", " ")))
    conv = E.convert_amount(cur, "amount", "currency", rates, "currency", "per_eur", "price_eur")
    terms = F.array_sort(F.array_distinct(T.strip_terms("infos", ",:", INGREDIENT_STOP_TERMS)))
    return conv.select("product_id", "amount", "currency", "price_eur",
                       F.coalesce(terms, F.array().cast("array<string>")).alias("terms"))


def clean_products(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split price, infer currency, convert to euros, ingredient terms; writes the table."""
    out = clean(_t(spark, base_dir, "products"), _t(spark, base_dir, "ip_blocks"),
                _t(spark, base_dir, "country_ref"), _t(spark, base_dir, "fx_rates"))
    target = out_dir or work_dir(spark, "clean_products")
    out.write.mode("overwrite").parquet(target)
    return out.sparkSession.read.parquet(target)


def product_term_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cleaned product and ingredient term, to filter products by ingredient."""
    out = clean(_t(spark, base_dir, "products"), _t(spark, base_dir, "ip_blocks"),
                _t(spark, base_dir, "country_ref"), _t(spark, base_dir, "fx_rates"))
    return term_rows(out, "terms", ["product_id", "amount", "currency", "price_eur"])


def capital_pair_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance of every unordered pair of reference capitals."""
    return E.pair_distances(_t(spark, base_dir, "country_ref"), "country", "capital_lat",
                            "capital_lon", a="country_a", b="country_b")


def closest_capital_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten closest pairs of reference capitals."""
    pairs = capital_pair_distances(spark, base_dir)
    top = O.top_k(pairs, [F.col("distance_km"), F.col("country_a"), F.col("country_b")],
                  CLOSEST_PAIRS)
    return top.select("rank", "country_a", "country_b", "distance_km")


def decode_block_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address blocks with country names; fails on a code missing from the country table."""
    blocks = _t(spark, base_dir, "ip_blocks")
    out = R.decode(blocks, "country", _t(spark, base_dir, "country_ref"), "country",
                   "country_name", order=["block_id"])
    return out.select("block_id", "ip_from", "ip_to", "country_name")


def products_stated_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with a stated currency first, each part by product id."""
    products = _t(spark, base_dir, "products").select(
        "product_id", C.stated_code("price").isNotNull().alias("stated"))
    return O.priority_sort(products, F.col("stated"), [F.col("product_id")]).select(
        "product_id", "stated", "pos")


_IP_SQL = r"""
WITH p AS (SELECT product_id, ip_address,
           CASE WHEN regexp_full_match(ip_address, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
                 AND TRY_CAST(split_part(ip_address, '.', 1) AS INT) <= 255
                 AND TRY_CAST(split_part(ip_address, '.', 2) AS INT) <= 255
                 AND TRY_CAST(split_part(ip_address, '.', 3) AS INT) <= 255
                 AND TRY_CAST(split_part(ip_address, '.', 4) AS INT) <= 255
           THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216
              + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536
              + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256
              + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END AS ip_number
           FROM products),
m AS (SELECT p.product_id, b.country,
             row_number() OVER (PARTITION BY p.product_id ORDER BY b.block_id) AS r
      FROM p JOIN ip_blocks b ON p.ip_number BETWEEN b.ip_from AND b.ip_to),
ipc AS (SELECT p.*, m.country FROM p LEFT JOIN m ON m.product_id = p.product_id AND m.r = 1)
"""

IP_COUNTRY_SQL = _IP_SQL + "SELECT product_id, ip_number, country FROM ipc"

_CURRENCY_SQL = _IP_SQL + """,
st AS (SELECT ipc.*, pr.price,
              CASE WHEN strpos(pr.price, ' ') > 0
                   THEN nullif(upper(trim(substring(pr.price, strpos(pr.price, ' ') + 1))), '') END AS stated
       FROM ipc JOIN products pr USING (product_id)),
cur AS (SELECT st.*, coalesce(stated, c.currencies[1]) AS currency, stated IS NULL AS inferred
        FROM st LEFT JOIN country_ref c ON c.country = st.country)
"""

INFER_CURRENCY_SQL = _CURRENCY_SQL + """
SELECT product_id, currency, inferred FROM cur WHERE currency IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = _CURRENCY_SQL + r""",
am AS (SELECT cur.*, TRY_CAST(split_part(price, ' ', 1) AS DOUBLE) AS amount FROM cur
       WHERE currency IS NOT NULL)
SELECT am.product_id, am.amount, am.currency,
       CASE WHEN r.per_eur = 0 THEN NULL ELSE am.amount / r.per_eur END AS price_eur,
       coalesce(list_sort(list_distinct(list_filter(
         regexp_split_to_array(translate(lower(pr.infos), ',:', ''), '[ \t\n\x0B\f\r]+'),
         lambda w: w <> '' AND w NOT IN ('and', 'may', 'contains', 'contain', 'ingredients')))), [])
         AS terms
FROM am JOIN products pr USING (product_id) LEFT JOIN fx_rates r ON r.currency = am.currency
"""

CAPITAL_PAIR_DISTANCES_SQL = """
SELECT a.country AS country_a, b.country AS country_b,
       2 * 6371.0 * asin(sqrt(least(pow(sin(radians(b.capital_lat - a.capital_lat) / 2), 2) +
         cos(radians(a.capital_lat)) * cos(radians(b.capital_lat)) *
         pow(sin(radians(b.capital_lon - a.capital_lon) / 2), 2), 1.0))) AS distance_km
FROM country_ref a JOIN country_ref b ON a.country < b.country
"""

CLOSEST_CAPITAL_PAIRS_SQL = f"""
SELECT (row_number() OVER (ORDER BY distance_km, country_a, country_b))::INTEGER AS rank,
       country_a, country_b, distance_km
FROM ({CAPITAL_PAIR_DISTANCES_SQL}) ORDER BY distance_km, country_a, country_b LIMIT {CLOSEST_PAIRS}
"""

DECODE_BLOCK_COUNTRIES_SQL = """
SELECT b.block_id, b.ip_from, b.ip_to, c.country_name
FROM ip_blocks b LEFT JOIN country_ref c ON c.country = b.country
"""

PRODUCTS_STATED_FIRST_SQL = """
WITH s AS (SELECT product_id,
                  coalesce(strpos(price, ' ') > 0
                           AND trim(substring(price, strpos(price, ' ') + 1)) <> '', false) AS stated
           FROM products)
SELECT product_id, stated, row_number() OVER (ORDER BY stated DESC, product_id)::BIGINT AS pos FROM s
"""
