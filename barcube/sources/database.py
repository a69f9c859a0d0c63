"""Connect to a relational database, publish each cuboid to its own table, and read the cuboids back.

Executors load a staging table in parallel. One database transaction then swaps its rows into
the eight tables, so the dashboard sees either the old totals or the new ones.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barcube.functions.columns import derive
from barcube.operators.lattice import CUBOIDS, DIMENSIONS, METRICS, select_cuboid
from barcube.session import is_local_mode
from barcube.sources.scratch import materialize_with_metrics

URL_SETTING = "spark.barcube.jdbc.url"
USER_SETTING = "spark.barcube.jdbc.user"

_MEASURES = ("row_count", *METRICS, "tick_timestamp")
_NUM_BUCKETS = 1024
_MAX_STAGING_ATTEMPTS = 3
# The maximum decimal precision that all common databases support.
MAX_DIGITS = 31


@dataclass(frozen=True)
class Database:
    """Connection settings for the target database. All executors need access to `url` and its JDBC driver."""

    url: str
    user: str | None = None
    password_variable: str = "BARCUBE_DB_PASSWORD"
    table_prefix: str = "cuboid_"
    connections: int = 4

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Build the config from the Spark settings, falling back to an embedded database in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url, spark.conf.get(USER_SETTING, None))
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave its log in the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(f"jdbc:derby:memory:barcube_{uuid.uuid4().hex};create=true")

    def credentials(self) -> dict[str, str]:
        properties = {
            "user": self.user,
            "password": os.environ.get(self.password_variable),
        }
        return {name: value for name, value in properties.items() if value}

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[JdbcConnection]:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.credentials())
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as jdbc:
            yield JdbcConnection(spark, self, jdbc)


class JdbcConnection:
    """Driver-side connection for statements that Spark's JDBC source can't issue. Table data never passes through it."""

    def __init__(self, spark: SparkSession, database: Database, jdbc) -> None:
        self.spark = spark
        self.database = database
        self._jdbc = jdbc
        self._quote = jdbc.getMetaData().getIdentifierQuoteString()

    def quoted(self, *columns: str) -> str:
        return ", ".join(f"{self._quote}{name}{self._quote}" for name in columns)

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._jdbc.createStatement()) as statement:
            return statement.executeUpdate(sql)

    def value(self, sql: str) -> str | None:
        """Return the first column of a query's first row as a string, or None if there are no rows."""
        with closing(self._jdbc.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            return result_set.getString(1) if result_set.next() else None

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read its result on an executor."""
        return self.spark.read.load(
            format="jdbc",
            url=self.database.url,
            query=sql,
            **self.database.credentials(),
        )

    def as_timestamp(self, expr: str, table: str, column: str) -> str:
        """Build SQL that converts a string to a column's timestamp type. In Derby, a cast would apply the JVM time zone."""
        if self._jdbc.getMetaData().getDatabaseProductName() == "Apache Derby":
            return f"TIMESTAMP({expr})"
        with closing(self._jdbc.createStatement()) as statement:
            empty_result = statement.executeQuery(
                f"SELECT {self.quoted(column)} FROM {table} WHERE 1 = 0"
            )
            return f"CAST({expr} AS {empty_result.getMetaData().getColumnTypeName(1)})"

    def has_primary_key(self, table: str) -> bool:
        jdbc = self._jdbc
        metadata = self._jdbc.getMetaData()
        name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        with closing(
            metadata.getPrimaryKeys(jdbc.getCatalog(), jdbc.getSchema(), name)
        ) as keys:
            return keys.next()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._jdbc.setAutoCommit(False)
        try:
            yield
            self._jdbc.commit()
        except BaseException:
            self._jdbc.rollback()
            raise
        self._jdbc.setAutoCommit(True)

    def stage(
        self,
        df: DataFrame,
        table: str,
        expected_count: int,
        varchar_columns: Sequence[str],
    ) -> None:
        """Write `df` to a staging table from the executors, rewriting it if a retried task left duplicate rows.

        `varchar_columns` must not be null. Timestamps are staged in them, since JDBC would shift them by the JVM time zone.
        """
        options = {
            **self.database.credentials(),
            "numPartitions": str(self.database.connections),
            "createTableColumnTypes": ", ".join(
                f"{name} VARCHAR(30)" for name in varchar_columns
            ),
        }
        for _ in range(_MAX_STAGING_ATTEMPTS):
            df.write.jdbc(self.database.url, table, "overwrite", options)
            with closing(self._jdbc.createStatement()) as statement:
                result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
                if result_set.next() and result_set.getLong(1) == expected_count:
                    return
        raise RuntimeError(
            f"{table} doesn't hold the {expected_count} rows that were written"
        )


def publish_cuboids(lattice: DataFrame, database: Database) -> int:
    """Overwrite all eight tables, creating them if needed, and return the row count."""
    spark = lattice.sparkSession
    df, counts = materialize_with_metrics(
        derive(
            lattice,
            sma_sum=f"CAST(sma_sum AS DECIMAL({MAX_DIGITS},4))",
            bucket=f"pmod(hash({', '.join(DIMENSIONS)}), {_NUM_BUCKETS})",
            tick_text="string(tick_timestamp)",
        ),
        rows="count(*)",
    )
    for cuboid in CUBOIDS:
        select_cuboid(df, cuboid).limit(0).write.jdbc(
            database.url,
            database.table_prefix + cuboid,
            "ignore",
            database.credentials(),
        )

    staging = f"{database.table_prefix}staging"
    with database.connect(spark) as connection:
        connection.stage(
            df.drop("tick_timestamp"), staging, counts["rows"], ["cuboid", "tick_text"]
        )
        _replace_from_staging(staging, connection)
    return counts["rows"]


def read_cuboids(spark: SparkSession, database: Database) -> DataFrame:
    """Read all eight tables into one lattice using partitioned JDBC reads."""
    properties = {**database.credentials(), "fetchsize": "10000"}
    cuboids = []
    for cuboid in CUBOIDS:
        table = database.table_prefix + cuboid
        stored = spark.read.jdbc(
            database.url,
            table,
            "bucket",
            0,
            _NUM_BUCKETS,
            database.connections,
            properties=properties,
        )
        cuboids.append(derive(stored, cuboid=f"'{cuboid}'"))
    lattice = derive(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cuboids),
        sma_sum="CAST(sma_sum AS DECIMAL(38,4))",
        tick_timestamp="CAST(tick_text AS TIMESTAMP_NTZ)",
    )
    return lattice.selectExpr("cuboid", *DIMENSIONS, *_MEASURES)


def _replace_from_staging(staging: str, connection: JdbcConnection) -> None:
    prefix = connection.database.table_prefix
    quote = connection.quoted
    timestamp = connection.as_timestamp(
        quote("tick_text"), f"{prefix}apex", "tick_timestamp"
    )
    with connection.transaction():
        for cuboid, dimensions in CUBOIDS.items():
            columns = quote(*dimensions, "row_count", *METRICS, "bucket", "tick_text")
            connection.execute(f"DELETE FROM {prefix}{cuboid}")
            connection.execute(
                f"INSERT INTO {prefix}{cuboid} ({columns}, {quote('tick_timestamp')}) "
                f"SELECT {columns}, {timestamp} FROM {staging} WHERE {quote('cuboid')} = '{cuboid}'"
            )
