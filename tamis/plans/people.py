"""Jobs over exported contact records ``people`` (every field as text).

``clean_people`` applies the cleaning steps in a fixed order (the order
changes the result): drop rows without a first name, drop repeated rows,
drop rows without a usable email, canonicalize the email, keep the first
row per mailbox. Later jobs build on its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamis.functions import cleaning as C
from tamis.operators import enrich as E
from tamis.operators import graph as G
from tamis.operators import ordering as O
from tamis.session import read_table, stored, work_dir
from tamis.sources import files

AS_OF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
MATCH_RADIUS_KM = 1500.0
PEOPLE_COLUMNS = ["row_no", "id", "first_name", "last_name", "email_address", "gender", "age",
                  "money", "lon", "lat", "phone", "registration", "inactive", "last_seen",
                  "address", "preference"]


def _people(spark, base_dir):
    return read_table(spark, base_dir, "people")


def clean(people: DataFrame) -> DataFrame:
    """The cleaned people rows (see the module docstring for the steps)."""
    others = [c for c in people.columns if c != "row_no"]
    step1 = people.where(F.col("first_name").isNotNull())
    # Repeated rows: identical in every column but row_no; the first is kept.
    step2 = step1.groupBy(*others).agg(F.min("row_no").alias("row_no"))
    step3 = step2.where(C.email_is_valid("email_address"))
    step4 = step3.withColumn("email", C.canonical_email("email_address"))
    cols = ["row_no", "id", "email", "first_name", "last_name", "gender", "age", "money",
            "registration", "last_seen", "address", "phone", "preference"]
    step5 = O.keep_first(step4, ["email"], [F.col("row_no")], [c for c in cols if c != "email"])
    return step5.select("row_no", "id", "email", *contact_fields(), "phone", "preference")


def contact_fields() -> list[Column]:
    """The typed and normalized fields of one contact record."""
    registration = C.parse_date("registration", "yyyy/MM/dd")
    return [
        C.join_names("first_name", "last_name").alias("full_name"),
        C.gender_code("gender").alias("gender"),
        C.to_int_part("age").alias("age"),
        C.parse_dollars("money").alias("dollars"),
        registration.alias("registration"),
        F.coalesce(C.epoch_seconds("last_seen"), registration.cast("timestamp")).alias("last_seen"),
        C.piece("address", ", ", 1).alias("country"),
    ]


def mailbox() -> Column:
    """The record's mailbox without ``+alias``; null where the address is unusable."""
    return F.when(C.email_is_valid("email_address"), C.canonical_email("email_address"))


def valid_phone() -> Column:
    return F.when(C.phone_is_valid("phone"), F.col("phone"))


def identities(people: DataFrame) -> DataFrame:
    """Every record with its ``person``, the lowest row number it is connected with.

    Records belong together when they share an id, a mailbox or a valid phone
    number, directly or through other records.
    """
    groups = G.shared_value_groups(people, "row_no", [F.nullif("id", F.lit("")), mailbox(), valid_phone()])
    return groups.select("row_no", F.col("group").alias("person"), F.col("n_rows").alias("n_records"))


def people_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact records grouped by the person they belong to."""
    return identities(_people(spark, base_dir))


def merged_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """One contact per person; gaps of the first record are filled from later ones.

    Each field is the lowest record's that has one, taken as a minimum that is
    combined within each task, so a person with very many records costs no more
    than others.
    """
    people = _people(spark, base_dir)
    records = people.select("row_no", mailbox().alias("email"), valid_phone().alias("phone"), *contact_fields())
    firsts = ["full_name", "gender", "age", "dollars", "registration", "country"]
    filled = {c: F.col(c).isNotNull() & (F.col(c).cast("string") != "") for c in firsts}
    return (records.join(identities(people), "row_no").groupBy("person", "n_records").agg(
        *[F.min(F.when(filled[c], F.struct("row_no", c)))[c].alias(c) for c in firsts],
        F.max("last_seen").alias("last_seen"),
        F.sort_array(F.collect_set("email")).alias("emails"), F.sort_array(F.collect_set("phone")).alias("phones"))
        .select("person", "n_records", *firsts[:5], "last_seen", "country", "emails", "phones"))


def clean_people(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the contact records and write the cleaned table (Parquet)."""
    target = out_dir or work_dir(spark, "clean_people")
    clean(_people(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def activity_phone(cleaned: DataFrame, as_of=AS_OF) -> DataFrame:
    return cleaned.where(C.phone_is_valid("phone")).select(
        "row_no", "last_seen", C.inactive_since("last_seen", as_of).alias("inactive"),
        "phone", C.is_mobile("phone").alias("mobile"))


def people_activity_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned people with a valid phone, flagged inactive and mobile."""
    return activity_phone(clean(_people(spark, base_dir)))


def money_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared country: cleaned people, their total dollars and mean age."""
    cleaned = clean(_people(spark, base_dir))
    return cleaned.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_people"), F.sum("dollars").alias("total_dollars"),
        F.avg("age").alias("mean_age"))


def nearest_countries(people: DataFrame, places: DataFrame) -> DataFrame:
    """Records with usable coordinates: ``row_no``, ``declared``, and ``nearest`` at ``distance_km``."""
    lat, lon = C.to_double("lat"), C.to_double("lon")
    located = (people.select("row_no", "address", lat.alias("_lat"), lon.alias("_lon"))
               .where(F.col("_lat").between(-90.0, 90.0) & F.col("_lon").between(-180.0, 180.0)))
    near = E.nearest_point(located, "_lat", "_lon", places, "country", "capital_lat",
                           "capital_lon", distance="distance_km", nearest="nearest")
    return near.withColumn("declared", C.piece("address", ", ", 1))


def check_country(people: DataFrame, places: DataFrame, radius_km: float = MATCH_RADIUS_KM
                  ) -> DataFrame:
    near = nearest_countries(people, places)
    point_country = F.when(F.col("distance_km") <= radius_km, F.col("nearest"))
    names = places.select(F.col("country").alias("_pc"), F.col("country_name").alias("_pname"))
    out = (near.withColumn("point_country", point_country)
           .join(names, F.col("point_country") == F.col("_pc"), "left"))
    ok = F.coalesce(F.col("point_country").isNotNull() & (F.col("_pname") == F.col("declared")),
                    F.lit(False))
    return out.select("row_no", "distance_km", "point_country", "declared", ok.alias("country_ok"))


def check_people_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country at each person's coordinates (nearest capital within 1500 km)
    and whether it matches the address country."""
    return check_country(_people(spark, base_dir), read_table(spark, base_dir, "country_ref"))


def people_country_mismatch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per declared country, how many records lie nearest another country's capital.

    The mismatching records are written to ``out_dir`` (Parquet) for review.
    """
    places = read_table(spark, base_dir, "country_ref")
    near = nearest_countries(_people(spark, base_dir), places).where("declared is not null")
    names = places.select(F.col("country").alias("nearest"), "country_name")
    records = stored(near.join(names, "nearest").select(
        "row_no", "declared", "nearest", (F.col("country_name") != F.col("declared")).alias("mismatch")), "nearest")
    records.where("mismatch").drop("mismatch").write.parquet(out_dir or work_dir(spark, "country_mismatch"))
    return (records.groupBy(F.col("declared").alias("country"))
            .agg(F.count(F.lit(1)).alias("n_people"), F.count_if("mismatch").alias("n_mismatch"))
            .withColumn("pct_mismatch", 100.0 * F.col("n_mismatch") / F.col("n_people")))


ROUND_TRIP_COLUMNS = ["row_no", "id", "first_name", "last_name", "email_address", "address"]


def people_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records as a quoted CSV with header, read them back as text."""
    from pyspark.sql.types import LongType
    target = out_dir or work_dir(spark, "people_csv")
    people = _people(spark, base_dir)
    files.write_csv(people, target, header=True)
    schema = files.all_text_schema(people.columns, {"row_no": LongType()})
    back = files.read_csv(spark, target, schema=schema, multiline=True)
    return back.select(*ROUND_TRIP_COLUMNS)


_EMAIL_VALID = r".+@[0-9a-zA-Z._-]+\.\w{2,}"
_EMAIL_PARTS = r"([0-9a-zA-Z._-]+)(\+[0-9a-zA-Z._-]+)?(@[0-9a-zA-Z._-]+\.\w{2,})"

CLEAN_PEOPLE_SQL = f"""
WITH s1 AS (SELECT * FROM people WHERE first_name IS NOT NULL),
s2 AS (SELECT min(row_no) AS row_no, id, first_name, last_name, email_address, gender, age, money,
              lon, lat, phone, registration, inactive, last_seen, address, preference
       FROM s1 GROUP BY ALL),
s3 AS (SELECT * FROM s2 WHERE email_address IS NOT NULL
         AND regexp_matches(email_address, '{_EMAIL_VALID}')),
s4 AS (SELECT *, CASE WHEN regexp_matches(email_address, '{_EMAIL_PARTS}') THEN
                   regexp_extract(email_address, '{_EMAIL_PARTS}', 1) ||
                   regexp_extract(email_address, '{_EMAIL_PARTS}', 3) END AS email FROM s3),
s5 AS (SELECT * FROM s4 QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_no) = 1)
SELECT row_no, id, email, first_name || ' ' || last_name AS full_name,
       CASE gender WHEN 'Female' THEN 'F' WHEN 'Male' THEN 'M' ELSE gender END AS gender,
       CASE WHEN isnan(TRY_CAST(age AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(trunc(TRY_CAST(age AS DOUBLE)) AS INTEGER) END AS age,
       CASE WHEN starts_with(money, '$') THEN TRY_CAST(substring(money, 2) AS DOUBLE)
            WHEN starts_with(money, '€') THEN TRY_CAST(replace(substring(money, 2), ',', '.') AS DOUBLE) * 1.10
       END AS dollars,
       try_strptime(registration, '%Y/%m/%d')::DATE AS registration,
       coalesce(to_timestamp(TRY_CAST(last_seen AS BIGINT)),
                try_strptime(registration, '%Y/%m/%d')) AS last_seen,
       CASE WHEN len(string_split(address, ', ')) >= 2 THEN string_split(address, ', ')[2] END
         AS country,
       phone, preference
FROM s5
"""

PEOPLE_ACTIVITY_PHONE_SQL = f"""
SELECT row_no, last_seen, last_seen < TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}' - INTERVAL 365 DAY AS inactive,
       phone, starts_with(phone, '06') OR starts_with(phone, '07') AS mobile
FROM ({CLEAN_PEOPLE_SQL}) WHERE phone IS NOT NULL AND regexp_full_match(phone, '[0-9]{{8,}}')
"""

MONEY_BY_COUNTRY_SQL = f"""
SELECT country, count(*)::BIGINT AS n_people, sum(dollars) AS total_dollars, avg(age) AS mean_age
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY country
"""

_HAVERSINE = ("2 * 6371.0 * asin(sqrt(least(pow(sin(radians(c.capital_lat - v.la) / 2), 2) + "
              "cos(radians(v.la)) * cos(radians(c.capital_lat)) * "
              "pow(sin(radians(c.capital_lon - v.lo) / 2), 2), 1.0)))")

CHECK_PEOPLE_COUNTRY_SQL = f"""
WITH p AS (SELECT row_no, address, TRY_CAST(lat AS DOUBLE) AS la, TRY_CAST(lon AS DOUBLE) AS lo
           FROM people),
v AS (SELECT * FROM p WHERE la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180),
d AS (SELECT v.row_no, v.address, c.country, c.country_name, {_HAVERSINE} AS dist
      FROM v CROSS JOIN country_ref c),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY dist, country) = 1),
o AS (SELECT row_no, dist AS distance_km,
             CASE WHEN dist <= {MATCH_RADIUS_KM} THEN country END AS point_country,
             CASE WHEN dist <= {MATCH_RADIUS_KM} THEN country_name END AS point_name,
             CASE WHEN len(string_split(address, ', ')) >= 2 THEN string_split(address, ', ')[2] END
               AS declared
      FROM n)
SELECT row_no, distance_km, point_country, declared,
       coalesce(point_country IS NOT NULL AND point_name = declared, false) AS country_ok
FROM o
"""

PEOPLE_ROUND_TRIP_SQL = "SELECT row_no, id, first_name, last_name, email_address, address FROM people"
