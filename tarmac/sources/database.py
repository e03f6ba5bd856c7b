"""JDBC access to the warehouse tables in a relational database.

The SQL is standard and targets PostgreSQL 15 or later. A local session can use the embedded
Derby that ships with Spark instead.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tarmac.runtime import scratch
from tarmac.tables import Table

JDBC_URL_CONFIG_KEY = "spark.tarmac.jdbc.url"

# Free-text columns that are never indexed or compared.
LONG_TEXT_COLUMNS = ("gate", "reason", "payload", "error_text", "manifest")

# Check constraints that require Spark-specific functions; the database also enforces all others.
SPARK_ONLY_CHECKS = ("airport_code", "service_date")

# Column types that differ from Spark's. IDs must compare by code point, as in Spark.
POSTGRES_TYPES = {
    "string": 'TEXT COLLATE "C"',
    "long text": "TEXT",
    "timestamp": "TIMESTAMPTZ",
}
DERBY_TYPES = {"string": "VARCHAR(1000)", "long text": "CLOB"}

# Derby's defaults are too small for bulk merges and concurrent identity value generation.
DERBY_SETTINGS = {
    "derby.storage.pageCacheSize": "10000",
    "derby.language.sequence.preallocator": "10000000",
}

# Partition column for parallel JDBC reads; also distinguishes duplicates written by task retries.
ROW_NUMBER_DDL = "row_no BIGINT GENERATED ALWAYS AS IDENTITY"


class Transaction:
    """Runs SQL statements within a single JDBC transaction."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, *statements: str) -> None:
        with self._statement() as statement:
            for sql in statements:
                statement.execute(sql)

    def number(self, query: str) -> int:
        """Run a query and return its first value as an integer, or 0 if it is null."""
        with self._statement() as statement:
            result_set = statement.executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, table_name: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = (
            table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
        )
        result_set = metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()

    @contextmanager
    def _statement(self) -> Iterator:
        statement = self._connection.createStatement()
        try:
            yield statement
        finally:
            statement.close()


@dataclass(frozen=True)
class Database:
    """A JDBC database; ``connections`` limits Spark's parallel connections per table."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back if the block raises."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            if not connection.isClosed():
                connection.rollback()
            raise
        finally:
            connection.close()

    def create_missing(self, *tables: Table) -> None:
        """Create any missing tables with their constraints. Pass parent tables first."""
        with self.transaction() as transaction:
            for table in tables:
                if not transaction.has_table(table.name):
                    definitions = [
                        *self._columns(table),
                        *_generate_constraint_ddl(table),
                    ]
                    transaction.execute(
                        f"CREATE TABLE {table.name} ({', '.join(definitions)})"
                    )

    def create_staging(self, table: Table, staging_name: str) -> None:
        """Create a staging table for ``table``, omitting constraints that retries could violate."""
        with self.transaction() as transaction:
            transaction.execute(
                f"CREATE TABLE {staging_name} ({', '.join(self._columns(table))})"
            )

    def append(self, table_name: str, df: DataFrame) -> None:
        """Insert rows from the executors, matching columns by name."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(
            self.url, table_name, mode="append", properties=dict(self.properties)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table over parallel connections, partitioned by ``row_no``."""
        with self.transaction() as transaction:
            max_row_no = transaction.number(f"SELECT max(row_no) FROM {table.name}")
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            column="row_no",
            lowerBound=0,
            upperBound=max_row_no + self.connections,
            numPartitions=self.connections,
            properties={"fetchsize": "10000", **self.properties},
        )
        return df.select(*table.columns).toDF(*table.columns)

    def _columns(self, table: Table) -> list[str]:
        type_map = DERBY_TYPES if self.url.startswith("jdbc:derby:") else POSTGRES_TYPES
        definitions = []
        for name, spark_type in table.columns.items():
            logical_type = "long text" if name in LONG_TEXT_COLUMNS else spark_type
            null_constraint = "" if name in table.optional else " NOT NULL"
            definitions.append(
                f"{name} {type_map.get(logical_type, logical_type)}{null_constraint}"
            )
        return [*definitions, ROW_NUMBER_DDL]


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at ``spark.tarmac.jdbc.url``, or a temporary embedded one if unset.

    An embedded database is visible only to its own process, so a cluster must set the URL.
    """
    if url := spark.conf.get(JDBC_URL_CONFIG_KEY, None):
        yield Database(spark, url)
        return
    if not scratch.is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    folder = scratch.new_scratch_folder(spark, "database")
    java = spark._jvm.java
    folder.make_folder()
    db_dir = str(folder).removeprefix("file:")
    for name, value in {
        **DERBY_SETTINGS,
        "derby.stream.error.file": f"{db_dir}/log",
    }.items():
        java.lang.System.getProperties().putIfAbsent(name, value)
    try:
        yield Database(spark, f"jdbc:derby:{db_dir}/warehouse;create=true")
    finally:
        # Derby reports even a clean shutdown by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(
                f"jdbc:derby:{db_dir}/warehouse;shutdown=true"
            )


def _generate_constraint_ddl(table: Table) -> Iterator[str]:
    yield f"PRIMARY KEY ({table.id_column})"
    if table.also_unique:
        yield f"UNIQUE ({', '.join(table.also_unique)})"
    if table.foreign_key:
        yield f"FOREIGN KEY ({table.foreign_key.column}) REFERENCES {table.foreign_key.parent.name}"
    for name, check in table.checks.items():
        if name not in SPARK_ONLY_CHECKS:
            yield f"CHECK ({check})"
