"""Read and write relational database tables over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.operators.shape import conform_to_schema
from wardlight.workspace import run_concurrently, is_local, checkpoint_reliably

log = logging.getLogger(__name__)

URL_CONFIG_KEY = "spark.wardlight.database.url"

# If no URL is configured, jobs try this nonexistent in-memory database and fall back to CSV.
DEFAULT_URL = "jdbc:derby:memory:wardlight"

_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"
_JVM_ERRORS = (Py4JJavaError, PySparkException)


class DatabaseError(Exception):
    """Raised when a database connection, read or load fails."""


@dataclass(frozen=True)
class Database:
    """JDBC client for a database with transactional DDL and standard quoting, such as PostgreSQL or Derby.

    ``properties`` holds connection properties such as ``user`` and ``password``. ``readers`` and ``writers`` cap
    the number of concurrent read and write tasks per table, so that a large cluster cannot overload the database.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> "Database":
        """Create a client from a JDBC URL or a URL of the form ``postgresql://user:password@host/name``."""
        if url.startswith("jdbc:"):
            return cls(spark, url)
        parts = urlsplit(url)
        credentials = {"user": parts.username, "password": parts.password}
        base_url = parts._replace(netloc=parts.netloc.rpartition("@")[2]).geturl()
        return cls(
            spark,
            f"jdbc:{base_url}",
            {name: unquote(value) for name, value in credentials.items() if value},
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Create a client from the session's ``spark.wardlight.database.url`` setting."""
        return cls.at(spark, spark.conf.get(URL_CONFIG_KEY, DEFAULT_URL))

    @property
    def is_derby(self) -> bool:
        """Whether the database is Derby, whose SQL dialect differs in a few places."""
        return self.url.startswith("jdbc:derby:")

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        timestamps: Mapping[str, Mapping[str, datetime]] | None = None,
    ) -> None:
        """Atomically replace ``tables`` by loading staging tables and swapping them in with a single transaction.

        If a target table already has all the columns, only its rows are replaced, which preserves its views, grants
        and indexes; ``timestamps`` supplies values for its extra timestamp columns. Other tables are recreated.
        Staging tables are always dropped. Each DataFrame is evaluated twice, once to count it and once to load it.
        """
        staging_tables = {f"{name}_incoming": df for name, df in tables.items()}
        try:
            with self._reporting_errors():
                # Create tables sequentially, because concurrent DDL can deadlock on the database catalog.
                for name, df in staging_tables.items():
                    self._write(name, df.limit(0), "overwrite")
                run_concurrently(
                    self.spark,
                    lambda name: self._fill(name, staging_tables[name]),
                    staging_tables,
                )
            swaps = (
                self._swap(name, df.columns, (timestamps or {}).get(name, {}))
                for name, df in tables.items()
            )
            self.execute(*(statement for swap in swaps for statement in swap))
        finally:
            for name in filter(self.has_table, staging_tables):
                self.execute(f"DROP TABLE {name}")

    def read(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> DataFrame:
        """Read the ``schema`` columns that exist in the table, in parallel date ranges of ``partition_column``."""
        properties = {**self.properties, "fetchsize": _JDBC_BATCH_SIZE}
        with self._reporting_errors():
            predicates = (
                self._date_ranges(name, partition_column) if partition_column else None
            )
            df = self.spark.read.jdbc(
                self.url, name, predicates=predicates, properties=properties
            )
            return conform_to_schema(
                df,
                StructType([column for column in schema if column.name in df.columns]),
            )

    def fetch(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> DataFrame:
        """Eagerly :meth:`read` and checkpoint a table, so errors surface here and later tasks never re-query it."""
        with self._reporting_errors():
            return checkpoint_reliably(self.read(name, schema, partition_column))

    def row_count(self, name: str) -> int:
        """Return the table's row count, computed in the database."""
        with self._reporting_errors():
            return self.query(f"SELECT COUNT(*) AS row_count FROM {name}").first()[0]

    def require_tables(self, *names: str) -> None:
        """Raise ``DatabaseError`` unless all the given tables can be queried."""
        self.execute(*(f"SELECT 1 FROM {name} WHERE 1 = 0" for name in names))

    def has_table(self, name: str) -> bool:
        """Return whether the table exists and can be queried."""
        try:
            self.require_tables(name)
        except DatabaseError:
            return False
        return True

    def columns(self, name: str) -> list[str]:
        """Return the table's column names, or an empty list if it does not exist."""
        with self._reporting_errors():
            return (
                self.query(f"SELECT * FROM {name}").columns
                if self.has_table(name)
                else []
            )

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=statement, **self.properties)
            .load()
        )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._reporting_errors(), closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except _JVM_ERRORS:
                connection.rollback()
                raise

    def _fill(self, name: str, df: DataFrame) -> None:
        """Load a staging table, retrying if the row count does not match.

        If an executor is lost just after committing, Spark inserts that partition twice. The count check detects this.
        """
        expected_count = df.count()
        for attempt in range(_MAX_LOAD_ATTEMPTS):
            self._write(name, df, "overwrite" if attempt else "append")
            actual_count = self.row_count(name)
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", name, actual_count, expected_count
            )
        raise DatabaseError(
            f"{name} did not hold its {expected_count} rows after {_MAX_LOAD_ATTEMPTS} loads."
        )

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        properties = {
            **self.properties,
            "numPartitions": str(self.writers),
            "batchsize": _JDBC_BATCH_SIZE,
        }
        df.write.jdbc(self.url, name, mode=mode, properties=properties)

    def _date_ranges(self, name: str, column: str) -> list[str]:
        """Build JDBC partition predicates that balance the rows, based on the table's daily row counts.

        With equal strides between the min and max date, a single mistyped date could put almost every row in one
        partition. The last predicate also matches null dates.
        """
        date_col = f'"{column}"'
        daily_counts = sorted(
            self.query(
                f"SELECT {date_col}, COUNT(*) AS n FROM {name} WHERE {date_col} IS NOT NULL GROUP BY {date_col}"
            ).collect()
        )
        target_rows = sum(count for _, count in daily_counts) / self.readers
        predicates = []
        lower_bound = f"{date_col} IS NOT NULL"
        partition_rows = 0
        for day, count in daily_counts[:-1]:
            partition_rows += count
            if partition_rows >= target_rows:
                predicates.append(f"{lower_bound} AND {date_col} <= {{d '{day}'}}")
                lower_bound = f"{date_col} > {{d '{day}'}}"
                partition_rows = 0
        return [*predicates, f"{lower_bound} OR {date_col} IS NULL"]

    def _swap(
        self, name: str, columns: list[str], timestamps: Mapping[str, datetime]
    ) -> list[str]:
        """Build the SQL statements that replace a table's contents with the staged rows."""
        existing_columns = self.columns(name)
        if set(columns) <= set(existing_columns):
            values = {f'"{column}"': f'"{column}"' for column in columns}
            values |= {
                f'"{column}"': f"{{ts '{time:%Y-%m-%d %H:%M:%S.%f}'}}"
                for column, time in timestamps.items()
            }
            select_sql = f"SELECT {', '.join(values.values())} FROM {name}_incoming"
            return [
                f"DELETE FROM {name}",
                f"INSERT INTO {name} ({', '.join(values)}) {select_sql}",
            ]
        rename_sql = (
            "RENAME TABLE {0}_incoming TO {0}"
            if self.is_derby
            else "ALTER TABLE {0}_incoming RENAME TO {0}"
        )
        return [
            *([f"DROP TABLE {name}"] if existing_columns else []),
            rename_sql.format(name),
        ]

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)

    @contextmanager
    def _reporting_errors(self) -> Iterator[None]:
        """Re-raise JVM errors as a one-line ``DatabaseError``, redacting the URL and any password in it."""
        try:
            yield
        except _JVM_ERRORS as error:
            message = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else str(error)
            )
            raise DatabaseError(
                message.partition("\n")[0].replace(self.url, "<database>")
            ) from error


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database and drop it on exit.

    The database runs in-process without a server, so it only supports local sessions. Write parallelism is kept
    low because concurrent writers to a Derby table just contend for locks.
    """
    if not is_local(spark):
        raise DatabaseError(
            "Executors in other processes cannot see an embedded database; name a shared one."
        )
    url = f"jdbc:derby:memory:wardlight-{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url, readers=4, writers=2)
    finally:
        # Derby reports a successful drop as an error.
        with suppress(DatabaseError):
            Database(spark, f"{url};drop=true").execute()
