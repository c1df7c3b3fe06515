"""Loading the cleaned table into a relational database over JDBC.

Credentials come from the environment and go into the connection
properties, never into the URL, so they do not appear in logs or plans.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etalens.schemas import CLEAN_SCHEMA
from etalens.sources.files import run_dir


# Session settings naming the database that receives the cleaned rows, and its driver class if the URL does not tell.
URL_SETTING = "spark.etalens.rider_data.url"
DRIVER_SETTING = "spark.etalens.rider_data.driver"


def target(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """The JDBC URL and extra properties of the rider database for this session; an error if no URL is set."""
    url, driver = spark.conf.get(URL_SETTING, None), spark.conf.get(DRIVER_SETTING, None)
    if not url:
        raise ValueError(f"set {URL_SETTING} to the JDBC URL of the database to load")
    return url, {"driver": driver} if driver else {}


def credentials_from_env(user_var: str = "DB_USER", password_var: str = "DB_PASSWORD") -> dict[str, str]:
    """JDBC ``user`` / ``password`` properties from environment variables (absent ones are left out)."""
    props = {}
    if os.environ.get(user_var):
        props["user"] = os.environ[user_var]
    if os.environ.get(password_var):
        props["password"] = os.environ[password_var]
    return props


def _run(spark: SparkSession, url: str, table: str, properties: dict[str, str], *statements: str) -> bool:
    """Run statements in one transaction; returns whether all of them succeeded, and undoes them if not."""
    jvm = spark._jvm
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(url, table, jvm.PythonUtils.toScalaMap(properties))
    connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).createConnectionFactory(options).apply(-1)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.execute(sql)
        connection.commit()
        return True
    except Py4JJavaError:
        connection.rollback()
        return False
    finally:
        connection.close()


def jdbc_replace_load(
    df: DataFrame,
    url: str,
    table: str = "rider_data",
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    batch_size: int = 10000,
    flatten_columns: tuple[str, ...] = ("order_load_band",),
    attempts: int = 3,
) -> None:
    """Replace ``table`` by the rows of ``df``: readers find the earlier rows or all new ones.

    A line break inside a ``flatten_columns`` value becomes a space.  ``num_partitions`` connections
    fill a table beside it.  A task that is repeated after its commit leaves its rows there twice, so
    the rows are counted, and the table is filled anew, up to ``attempts`` times, until their number is
    right.  Only then does it take the place and the name of ``table``.
    """
    spark = df.sparkSession
    props = {**credentials_from_env(), **(properties or {})}
    out = df
    for name in flatten_columns:
        if name in df.columns:
            out = out.withColumn(name, F.regexp_replace(F.col(name), r"\r?\n", " "))
    path = run_dir(spark, "jdbc_load")
    out.write.parquet(path)
    stored = spark.read.schema(out.schema).parquet(path)
    staging, rows = f"{table}_load", stored.count()
    for _ in range(attempts):
        (
            stored.repartition(num_partitions)
            .write.mode("overwrite")
            .option("truncate", "false")
            .option("batchsize", batch_size)
            .option("numPartitions", num_partitions)
            .jdbc(url, staging, properties=props)
        )
        if spark.read.jdbc(url, staging, properties=props).count() == rows:
            break
    else:
        raise RuntimeError(f"{staging} did not receive {rows} rows in {attempts} attempts; {table} is unchanged")
    rename = f"RENAME TABLE {staging} TO {table}" if url.startswith("jdbc:derby:") else f"ALTER TABLE {staging} RENAME TO {table}"
    # without an earlier table there is nothing to drop
    if not (_run(spark, url, table, props, f"DROP TABLE {table}", rename) or _run(spark, url, table, props, rename)):
        raise RuntimeError(f"{staging} could not take the place of {table}")


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str = "rider_data",
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table loaded by :func:`jdbc_replace_load`, cast back to the cleaned schema.

    ``num_partitions`` connections each read a range of store ids; rows
    without one come with the first range.
    """
    # times have no zone: read as timestamps they would shift between the session's and the JVM's
    known = {**credentials_from_env(), **(properties or {}), "url": url, "preferTimestampNTZ": True}
    store = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier("store_id")
    low, high = (
        spark.read.format("jdbc")
        .options(**known, query=f"SELECT MIN({store}) AS low, MAX({store}) AS high FROM {table}")
        .load()
        .first()
    )
    ranges = {}
    if low is not None:
        ranges = {"partitionColumn": "store_id", "lowerBound": low, "upperBound": high + 1, "numPartitions": num_partitions}
    df = spark.read.format("jdbc").options(**known, **ranges, dbtable=table).load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields]
    )
