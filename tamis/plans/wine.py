"""Jobs over the wide wine sales ledger ``wine_purchases``.

The ledger repeats wine, client and place facts on every purchase line. The
jobs normalize it into wine, client, place and sale relations, ask
relational questions of them (semi and anti joins, NOT IN, division),
report totals, shares and pivots, keep table versions, and profile the
functional dependencies and keys that hold in the data.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tamis.operators import aggregate as A
from tamis.operators import dependencies as D
from tamis.operators import ordering as O
from tamis.operators import relational as R
from tamis.session import read_table
from tamis.sources import catalog

VINTAGE = 1980
RECENT_FROM = 1997
BIG_BUYER_QTE = 100
BOTH_CRUS = ["Château Lestrac", "Mas Fenouillet"]
# Regions merged into one new region by merged_region_totals.
REGION_MERGE = {"Alpes": "Rhône-Alpes", "Rhône": "Rhône-Alpes"}
CLIENT_TYPES = ["petit", "moyen", "gros"]
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy"]

# The relations of the normalized ledger, with their keys.
RELATIONS = {
    "wine": (["nv", "cru", "degre", "mill"], ["nv"]),
    "client": (["nb", "nom", "prenom", "type"], ["nb"]),
    "place": (["lieu", "region"], ["lieu"]),
    "sale": (["nv", "nb", "dates", "lieu", "qte"], ["nv", "nb", "dates", "lieu"]),
}
# The dependencies the ledger is meant to satisfy.
INTENDED_FDS = [(["nv"], ["cru", "degre", "mill"]), (["nb"], ["nom", "prenom", "type"]),
                (["lieu"], ["region"])]
LEDGER_COLUMNS = ["nv", "cru", "degre", "mill", "dates", "lieu", "qte", "nb", "nom", "prenom",
                  "type", "region"]
KEY_CANDIDATES = [["nv", "nb", "dates", "lieu"], ["nv", "nb", "dates", "lieu", "qte"],
                  ["nv", "nb"], ["nb", "dates", "lieu", "qte", "cru"]]


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wine_purchases")


def relation(led: DataFrame, name: str) -> DataFrame:
    """Distinct projection of the ledger onto a relation, null keys dropped."""
    cols, key = RELATIONS[name]
    return R.drop_missing(led.select(*cols), key).distinct()


def relations(led: DataFrame) -> dict[str, DataFrame]:
    return {name: relation(led, name) for name in RELATIONS}


def sale_date(col: str = "dates"):
    """The sale date read as yyyy-MM-dd, else dd/MM/yyyy, else null."""
    return F.coalesce(*[F.try_to_date(F.col(col), f) for f in DATE_FORMATS])


# --- relational questions -------------------------------------------------

def vintage_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients with at least one purchase of a 1980 wine."""
    led = ledger(spark, base_dir)
    return (led.where((F.col("mill") == VINTAGE) & F.col("nv").isNotNull() & F.col("nb").isNotNull())
            .select("nb").distinct())


def clients_without_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients of the client relation with no row in the sale relation."""
    rel = relations(ledger(spark, base_dir))
    return R.anti_join(rel["client"].select("nb").distinct(), rel["sale"], ["nb"])


def clients_not_buying_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients with no 1980 purchase, under SQL ``NOT IN`` null rules."""
    led = ledger(spark, base_dir)
    clients = relation(led, "client").select("nb").distinct()
    excluded = led.where(F.col("mill") == VINTAGE).select("nb")
    return R.not_in(clients, excluded, "nb")


def clients_only_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients all of whose purchases are of wines from 1997 or later."""
    return R.only_matching(ledger(spark, base_dir), "nb", F.col("mill") >= RECENT_FROM)


def clients_buying_every_cru(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relational division: clients who bought every cru of the ledger."""
    everyone = ledger(spark, base_dir)
    facts = everyone.where(F.col("nv").isNotNull())
    return R.divide(facts, facts.select("cru"), "nb", "cru", everyone)


def clients_buying_both(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients who bought both named crus."""
    return R.having_all(ledger(spark, base_dir), "nb", "cru", BOTH_CRUS)


# --- versions -------------------------------------------------------------

def promoted_clients(led: DataFrame) -> DataFrame:
    """The client relation with type 'gros' for clients buying more than 100 in total."""
    rel = relations(led)
    totals = rel["sale"].groupBy("nb").agg(F.sum("qte").alias("_total"))
    joined = rel["client"].join(totals, "nb", "left")
    return joined.select(
        "nb", "nom", "prenom",
        F.when(F.col("_total") > BIG_BUYER_QTE, F.lit("gros")).otherwise(F.col("type")).alias("type"))


def promote_big_buyers(spark: SparkSession, base_dir: str, table: str = "wine_client") -> DataFrame:
    """Promote big buyers in a new version of the client table.

    Writes the client table, snapshots it, writes the promoted rows as the
    next version, and returns a view over the current version.
    """
    led = ledger(spark, base_dir)
    catalog.create_table(spark, table, relation(led, "client"), key=["nb"], not_null=["nb"])
    catalog.snapshot(spark, spark.table(table), f"{table}_snapshot")
    promoted = promoted_clients(led.select(*LEDGER_COLUMNS))
    catalog.write_version(spark, table, promoted)
    return catalog.create_view(spark, f"{table}_current", f"SELECT nb, nom, prenom, type FROM {table}")


def client_type_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client rows whose type differs between the old relation and the promoted one."""
    led = ledger(spark, base_dir)
    return R.changed_rows(relation(led, "client"), promoted_clients(led), ["nb", "nom", "prenom"],
                          "type")


def number_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive purchase ids in date order (undated last), then line order."""
    led = ledger(spark, base_dir).select("line_no", sale_date().alias("sale_date"))
    numbered = O.assign_ids(led, [O.nulls_last("sale_date"), F.col("sale_date"), F.col("line_no")],
                            out="sale_id")
    return numbered.select("line_no", "sale_date", "sale_id")


# --- totals and reshaping -------------------------------------------------

def region_vintage_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total quantity and rows per region and vintage."""
    led = ledger(spark, base_dir)
    return A.group_sum(led, ["region", "mill"], {"qte": "qte_total"}, count_as="n_rows")


def popular_wines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wines bought by more than five different clients."""
    led = ledger(spark, base_dir).where(F.col("nv").isNotNull())
    return A.group_having(led, ["nv"], [F.count_distinct("nb").alias("n_clients"),
                                         F.sum("qte").alias("qte_total")],
                          F.col("n_clients") > 5)


def place_share_of_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity per place with its region's total and percentage share.

    Places are aggregated first, so the share step works on one row per place.
    """
    led = ledger(spark, base_dir)
    places = A.group_sum(led, ["region", "lieu"], {"qte": "qte_place"}, zero_if_empty=True)
    shared = A.share_of_group(places, ["region"], "qte_place", total="qte_region")
    return shared.select("region", "lieu", "qte_place", "qte_region", "pct")


def first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's earliest purchase (undated last, then lowest line)."""
    led = ledger(spark, base_dir).where(F.col("nb").isNotNull()).withColumn("sale_date", sale_date())
    first = O.keep_first(led, ["nb"], [O.nulls_last("sale_date"), F.col("sale_date"),
                                       F.col("line_no")], ["line_no", "nv", "sale_date"])
    return first.select("nb", "line_no", "nv", "sale_date")


def region_type_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity per region and client type, plus a TOTAL row per region."""
    return A.with_subtotals(ledger(spark, base_dir), "region", "type", "qte")


def merged_region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity and rows per region after merging Alpes and Rhône."""
    merged = A.merge_categories(ledger(spark, base_dir), "region", REGION_MERGE)
    return A.group_sum(merged, ["region"], {"qte": "qte"}, count_as="n_rows", zero_if_empty=True)


def region_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean quantity per region, one column per client type."""
    return A.pivot(ledger(spark, base_dir), ["region"], "type", "qte", CLIENT_TYPES, "avg")


# --- normalization and constraints ----------------------------------------

def normalize(spark: SparkSession, led: DataFrame, prefix: str = "wine_ledger") -> dict[str, DataFrame]:
    """Write the four relations as catalog tables ``{prefix}_{name}``."""
    out = {}
    for name, (cols, key) in RELATIONS.items():
        out[name] = catalog.create_table(spark, f"{prefix}_{name}", relation(led, name),
                                         key=key, not_null=key)
    return out


def normalize_wine_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the ledger into relations stored as tables; return the sale table."""
    return normalize(spark, ledger(spark, base_dir))["sale"]


def wine_relation(spark: SparkSession, base_dir: str) -> DataFrame:
    return relation(ledger(spark, base_dir), "wine")


def client_relation(spark: SparkSession, base_dir: str) -> DataFrame:
    return relation(ledger(spark, base_dir), "client")


def rejoin_wine_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural join of sale with wine, client and place."""
    rel = relations(ledger(spark, base_dir))
    joined = R.natural_join(R.natural_join(R.natural_join(rel["sale"], rel["wine"]),
                                           rel["client"]), rel["place"])
    return joined.select("nv", "cru", "degre", "mill", "dates", "lieu", "qte", "nb", "nom",
                         "prenom", "type", "region")


def check_constraints(led: DataFrame, rel: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of primary-key, foreign-key and not-null rules."""
    parts = []

    def dup_rows(df, key):
        return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))

    for name in ["wine", "client", "place", "sale"]:
        parts.append(dup_rows(rel[name], RELATIONS[name][1]).select(
            F.lit(f"pk_{name}").alias("rule"), "violations"))
    for target, key in [("wine", "nv"), ("client", "nb"), ("place", "lieu")]:
        missing = R.anti_join(rel["sale"], rel[target].select(key).distinct(), [key])
        parts.append(missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                     .select(F.lit(f"fk_sale_{target}").alias("rule"), "violations"))
    nulls = led.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}")
                      for c in ["nv", "nb", "dates", "qte"]])
    parts.append(A.unpivot(nulls, [], [f"null_{c}" for c in ["nv", "nb", "dates", "qte"]],
                           "rule", "violations"))
    return R.union_by_name(parts)


def wine_constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    led = ledger(spark, base_dir)
    return check_constraints(led, relations(led))


# --- dependency profiling -------------------------------------------------

def _fd_text(lhs, rhs):
    return f"{','.join(lhs)}->{','.join(rhs)}"


def wine_fd_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left-hand values of the intended dependencies with several right-hand tuples."""
    led = ledger(spark, base_dir)
    parts = []
    for lhs, rhs in INTENDED_FDS:
        v = D.fd_violations(led, lhs, rhs)
        parts.append(v.select(F.lit(_fd_text(lhs, rhs)).alias("fd"),
                              F.col(lhs[0]).cast("string").alias("lhs"), "n_rhs"))
    return R.union_by_name(parts)


def _profile_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger(spark, base_dir).select(*LEDGER_COLUMNS)


def wine_column_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column with the other columns it determines in the data."""
    df = _profile_frame(spark, base_dir)
    found = D.closures(df, [(c,) for c in LEDGER_COLUMNS], LEDGER_COLUMNS)
    rows = [(c, sorted(found[(c,)])) for c in LEDGER_COLUMNS]
    schema = StructType([StructField("col", StringType()),
                         StructField("determined", ArrayType(StringType()))])
    return spark.createDataFrame(rows, schema)


def wine_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Superkey and minimal-key checks of given column sets."""
    df = _profile_frame(spark, base_dir)
    rows = D.key_checks(df, KEY_CANDIDATES, LEDGER_COLUMNS)
    schema = StructType([StructField("cols", ArrayType(StringType())),
                         StructField("is_superkey", BooleanType()),
                         StructField("is_key", BooleanType())])
    return spark.createDataFrame(rows, schema)


def wine_discover_fds(spark: SparkSession, base_dir: str) -> DataFrame:
    """One- and two-column sets with the further columns they determine."""
    df = _profile_frame(spark, base_dir)
    rows = D.discover_fds(df, 2, LEDGER_COLUMNS)
    schema = StructType([StructField("lhs", ArrayType(StringType())),
                         StructField("determined", ArrayType(StringType()))])
    return spark.createDataFrame(rows, schema)


_KEYS_SCHEMA = StructType([StructField("cols", ArrayType(StringType())),
                           StructField("size", IntegerType())])


def wine_superkeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """All superkeys of at most three columns."""
    keys = D.superkeys(_profile_frame(spark, base_dir), 3, LEDGER_COLUMNS)
    return spark.createDataFrame([(k, len(k)) for k in keys], _KEYS_SCHEMA)


def wine_candidate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """All minimal keys of the ledger data, shortest first."""
    keys = D.candidate_keys(_profile_frame(spark, base_dir), universe=LEDGER_COLUMNS)
    return spark.createDataFrame([(k, len(k)) for k in keys], _KEYS_SCHEMA)


# --- the same results stated in SQL (DuckDB) ---------------------------

_REL_SQL = {
    "wine": "SELECT DISTINCT nv, cru, degre, mill FROM wine_purchases WHERE nv IS NOT NULL",
    "client": "SELECT DISTINCT nb, nom, prenom, type FROM wine_purchases WHERE nb IS NOT NULL",
    "place": "SELECT DISTINCT lieu, region FROM wine_purchases WHERE lieu IS NOT NULL",
    "sale": ("SELECT DISTINCT nv, nb, dates, lieu, qte FROM wine_purchases WHERE nv IS NOT NULL "
             "AND nb IS NOT NULL AND dates IS NOT NULL AND lieu IS NOT NULL"),
}
_SALE_DATE_SQL = ("coalesce(try_strptime(dates, '%Y-%m-%d'), try_strptime(dates, '%d/%m/%Y'))::DATE")

VINTAGE_BUYERS_SQL = f"""
SELECT DISTINCT nb FROM wine_purchases WHERE mill = {VINTAGE} AND nv IS NOT NULL AND nb IS NOT NULL
"""
CLIENTS_WITHOUT_SALE_SQL = f"""
SELECT DISTINCT nb FROM ({_REL_SQL['client']}) c
WHERE NOT EXISTS (SELECT 1 FROM ({_REL_SQL['sale']}) s WHERE s.nb = c.nb)
"""
CLIENTS_NOT_BUYING_VINTAGE_SQL = f"""
SELECT DISTINCT nb FROM ({_REL_SQL['client']}) c
WHERE nb NOT IN (SELECT nb FROM wine_purchases WHERE mill = {VINTAGE})
"""
CLIENTS_ONLY_RECENT_SQL = f"""
SELECT nb FROM wine_purchases WHERE nb IS NOT NULL GROUP BY nb
HAVING count(*) FILTER (WHERE mill >= {RECENT_FROM}) > 0
   AND count(*) FILTER (WHERE mill < {RECENT_FROM}) = 0
"""
CLIENTS_BUYING_EVERY_CRU_SQL = """
SELECT nb FROM (SELECT DISTINCT nb, cru FROM wine_purchases WHERE nv IS NOT NULL AND nb IS NOT NULL)
GROUP BY nb
HAVING count(*) = (SELECT count(DISTINCT cru) FROM wine_purchases WHERE nv IS NOT NULL)
"""
CLIENTS_BUYING_BOTH_SQL = f"""
SELECT nb FROM wine_purchases WHERE nb IS NOT NULL AND cru = '{BOTH_CRUS[0]}'
INTERSECT
SELECT nb FROM wine_purchases WHERE nb IS NOT NULL AND cru = '{BOTH_CRUS[1]}'
"""
_PROMOTED_SQL = f"""
SELECT c.nb, c.nom, c.prenom,
       CASE WHEN t.total > {BIG_BUYER_QTE} THEN 'gros' ELSE c.type END AS type
FROM ({_REL_SQL['client']}) c
LEFT JOIN (SELECT nb, sum(qte) AS total FROM ({_REL_SQL['sale']}) GROUP BY nb) t ON c.nb = t.nb
"""
PROMOTE_BIG_BUYERS_SQL = _PROMOTED_SQL
CLIENT_TYPE_CHANGES_SQL = f"""
SELECT o.nb, o.nom, o.prenom, o.type AS old_type, n.type AS new_type
FROM ({_REL_SQL['client']}) o JOIN ({_PROMOTED_SQL}) n
  ON o.nb IS NOT DISTINCT FROM n.nb AND o.nom IS NOT DISTINCT FROM n.nom
 AND o.prenom IS NOT DISTINCT FROM n.prenom
WHERE o.type IS DISTINCT FROM n.type
"""
NUMBER_PURCHASES_SQL = f"""
SELECT line_no, sale_date,
       row_number() OVER (ORDER BY sale_date ASC NULLS LAST, line_no)::BIGINT AS sale_id
FROM (SELECT line_no, {_SALE_DATE_SQL} AS sale_date FROM wine_purchases)
"""
REGION_VINTAGE_TOTALS_SQL = """
SELECT region, mill, sum(qte)::BIGINT AS qte_total, count(*)::BIGINT AS n_rows
FROM wine_purchases GROUP BY region, mill
"""
POPULAR_WINES_SQL = """
SELECT nv, count(DISTINCT nb)::BIGINT AS n_clients, sum(qte)::BIGINT AS qte_total
FROM wine_purchases WHERE nv IS NOT NULL GROUP BY nv HAVING count(DISTINCT nb) > 5
"""
PLACE_SHARE_OF_REGION_SQL = """
WITH p AS (SELECT region, lieu, coalesce(sum(qte), 0)::BIGINT AS qte_place
           FROM wine_purchases GROUP BY region, lieu)
SELECT region, lieu, qte_place, (sum(qte_place) OVER (PARTITION BY region))::BIGINT AS qte_region,
       CASE WHEN sum(qte_place) OVER (PARTITION BY region) = 0 THEN NULL
            ELSE 100.0 * qte_place / sum(qte_place) OVER (PARTITION BY region) END AS pct
FROM p
"""
FIRST_PURCHASE_SQL = f"""
SELECT nb, line_no, nv, sale_date FROM (
  SELECT nb, line_no, nv, {_SALE_DATE_SQL} AS sale_date,
         row_number() OVER (PARTITION BY nb ORDER BY {_SALE_DATE_SQL} ASC NULLS LAST, line_no) AS r
  FROM wine_purchases WHERE nb IS NOT NULL) WHERE r = 1
"""
REGION_TYPE_SUBTOTALS_SQL = """
SELECT region, type, coalesce(sum(qte), 0)::BIGINT AS qte FROM wine_purchases
WHERE type IS NULL OR type <> 'TOTAL' GROUP BY region, type
UNION ALL
SELECT region, 'TOTAL', coalesce(sum(qte), 0)::BIGINT FROM wine_purchases
WHERE type IS NULL OR type <> 'TOTAL' GROUP BY region
"""
MERGED_REGION_TOTALS_SQL = """
SELECT CASE WHEN region IN ('Alpes', 'Rhône') THEN 'Rhône-Alpes' ELSE region END AS region,
       coalesce(sum(qte), 0)::BIGINT AS qte, count(*)::BIGINT AS n_rows
FROM wine_purchases GROUP BY 1
"""
REGION_TYPE_PIVOT_SQL = """
SELECT region, avg(qte) FILTER (WHERE type = 'petit') AS petit,
       avg(qte) FILTER (WHERE type = 'moyen') AS moyen,
       avg(qte) FILTER (WHERE type = 'gros') AS gros
FROM wine_purchases GROUP BY region
"""
NORMALIZE_WINE_LEDGER_SQL = _REL_SQL["sale"]
WINE_RELATION_SQL = _REL_SQL["wine"]
CLIENT_RELATION_SQL = _REL_SQL["client"]
REJOIN_WINE_RELATIONS_SQL = f"""
SELECT s.nv, w.cru, w.degre, w.mill, s.dates, s.lieu, s.qte, s.nb, c.nom, c.prenom, c.type, p.region
FROM ({_REL_SQL['sale']}) s JOIN ({_REL_SQL['wine']}) w ON s.nv = w.nv
JOIN ({_REL_SQL['client']}) c ON s.nb = c.nb JOIN ({_REL_SQL['place']}) p ON s.lieu = p.lieu
"""


def _pk_sql(rule, rel, key):
    k = ", ".join(key)
    return (f"SELECT '{rule}' AS rule, coalesce(sum(n), 0)::BIGINT AS violations FROM "
            f"(SELECT count(*) AS n FROM ({_REL_SQL[rel]}) GROUP BY {k} HAVING count(*) > 1)")


def _fk_sql(target, key):
    return (f"SELECT 'fk_sale_{target}', count(*)::BIGINT FROM ({_REL_SQL['sale']}) s "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({_REL_SQL[target]}) t WHERE t.{key} = s.{key})")


WINE_CONSTRAINT_REPORT_SQL = "\nUNION ALL\n".join(
    [_pk_sql(f"pk_{n}", n, RELATIONS[n][1]) for n in ["wine", "client", "place", "sale"]]
    + [_fk_sql(t, k) for t, k in [("wine", "nv"), ("client", "nb"), ("place", "lieu")]]
    + [f"SELECT 'null_{c}', count(*)::BIGINT FROM wine_purchases WHERE {c} IS NULL"
       for c in ["nv", "nb", "dates", "qte"]])

WINE_FD_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_fd_text(lhs, rhs)}' AS fd, CAST({lhs[0]} AS VARCHAR) AS lhs, count(*)::BIGINT AS n_rhs "
    f"FROM (SELECT DISTINCT {', '.join(lhs + rhs)} FROM wine_purchases) GROUP BY {lhs[0]} "
    f"HAVING count(*) > 1"
    for lhs, rhs in INTENDED_FDS)


def _n_of(cols) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM wine_purchases))"


def _closure_sql(sets) -> str:
    """DuckDB SQL: for each set L, the sorted columns A outside L with n(L) = n(L + A)."""
    rows = []
    for s in sets:
        for a in LEDGER_COLUMNS:
            if a in s:
                continue
            rows.append(f"SELECT {list(s)!r} AS lhs, '{a}' AS a, "
                        f"{_n_of(list(s))} = {_n_of(list(s) + [a])} AS holds")
    body = "\nUNION ALL\n".join(rows)
    return (f"SELECT lhs, list_sort(list(a) FILTER (WHERE holds)) AS determined "
            f"FROM ({body}) GROUP BY lhs")


WINE_COLUMN_CLOSURE_SQL = (
    f"SELECT lhs[1] AS col, coalesce(determined, []) AS determined "
    f"FROM ({_closure_sql([(c,) for c in LEDGER_COLUMNS])})")

WINE_DISCOVER_FDS_SQL = (
    "SELECT lhs, determined FROM ("
    + _closure_sql([s for k in (1, 2) for s in combinations(sorted(LEDGER_COLUMNS), k)])
    + ") WHERE determined IS NOT NULL AND len(determined) > 0")

_N_ALL = _n_of(LEDGER_COLUMNS)

WINE_SUPERKEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT {list(s)!r} AS cols, {len(s)}::INTEGER AS size WHERE {_n_of(list(s))} = {_N_ALL}"
    for k in (1, 2, 3) for s in combinations(sorted(LEDGER_COLUMNS), k))


def _superkey_sql(cols) -> str:
    return f"({_n_of(cols)} = {_N_ALL})"


WINE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT {c!r} AS cols, {_superkey_sql(c)} AS is_superkey, "
    f"({_superkey_sql(c)} AND NOT ("
    + " OR ".join(_superkey_sql([x for x in c if x != d]) for d in c)
    + ")) AS is_key"
    for c in KEY_CANDIDATES)
