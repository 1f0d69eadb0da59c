"""Catalog tables, snapshots, versions and views.

Plain Parquet has no UPDATE, so a changed table is written as a new version
at a fresh location and the catalog name is re-pointed at it; readers of the
old version are never overwritten mid-read. Tables that grow by whole
partitions take in new ones in place. Keys and not-null columns are
declared in the table properties and enforced by checks
(:func:`tamis.plans.wine.check_constraints`), not by the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tamis.session import checkpoint_dir


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh location for a version of table ``name`` in the shared folder."""
    return f"{checkpoint_dir(spark)}/tamis-tables/{name}/v-{uuid.uuid4().hex[:12]}"


def create_table(spark: SparkSession, name: str, df: DataFrame, key: list[str] | None = None,
                 not_null: list[str] | None = None, location: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet catalog table ``name``, replacing an earlier version.

    ``key`` and ``not_null`` are recorded as table properties
    (``tamis.key``, ``tamis.not_null``).
    """
    location = location or table_location(spark, name)
    df.write.mode("overwrite").parquet(location)
    drop_table(spark, name)
    props = {}
    if key:
        props["tamis.key"] = ",".join(key)
    if not_null:
        props["tamis.not_null"] = ",".join(not_null)
    prop_sql = ""
    if props:
        prop_sql = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in props.items()) + ")"
    spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'{prop_sql}")
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists (the data files stay where they are)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The declared properties of a catalog table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def insert_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows (a query result or literal rows) to a catalog table by position."""
    rows.write.insertInto(name)


def create_partitioned_table(spark: SparkSession, name: str, columns: str, by: str) -> None:
    """An empty table, split by column ``by``, that :func:`load_partitions` fills.

    ``columns`` is a schema in SQL. An earlier table of that name is replaced.
    """
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic') "
              f"PARTITIONED BY ({by}) LOCATION '{table_location(spark, name)}'")


def load_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Add ``rows`` to a partitioned table; partitions that ``rows`` has are replaced.

    Loading the same rows again therefore adds nothing, also after a load that
    broke off, and other partitions keep their rows. A row that comes late must
    be loaded together with the rest of its partition.
    """
    rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)


def snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store a result that later changes to its inputs do not affect."""
    return create_table(spark, name, df)


def write_version(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` and switch the name to it.

    The new rows go to a fresh location first; only then is the catalog entry
    replaced, so a job still reading the previous version is unaffected.
    """
    props = {}
    if spark.catalog.tableExists(name):
        props = {k: v for k, v in table_properties(spark, name).items() if k.startswith("tamis.")}
    location = table_location(spark, name)
    df.write.mode("overwrite").parquet(location)
    drop_table(spark, name)
    prop_sql = ""
    if props:
        prop_sql = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in props.items()) + ")"
    spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'{prop_sql}")
    return spark.table(name)


def create_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """A named query that follows its base tables on every read."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {_quote(name)} AS {sql}")
    return spark.table(name)


def drop_view(spark: SparkSession, name: str) -> None:
    spark.catalog.dropTempView(name)
