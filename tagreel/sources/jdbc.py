"""Parallel JDBC reads and appends."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from string import digits

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tagreel.session import is_single_process
from tagreel.sources import schemas

# Reads are range-partitioned on the first of these columns that the table has. Detections are not
# partitioned by video to avoid skew: a single video can account for a large share of them.
SPLIT_COLUMNS = {
    **dict.fromkeys(schemas.DETECTION_TABLES.values(), ("detected_at", "class_id")),
    schemas.VIDEOS: ("video_id",),
    schemas.REQUESTS: ("request_id",),
}
FETCH_SIZE = 10_000
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """Connection settings for one database.

    connections: the maximum number of tasks that read or write a table concurrently.
    table_names: maps the library's table names to the database's, where they differ. An aliased
        subquery also works, and can rename, cast or add columns.
    column_names: per table, maps declared column names to the database's, where they differ.
    split_columns: per table, the numeric, date or timestamp column used to partition reads.
    options: additional Spark JDBC options.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a declared table and validate its schema.

        Numeric and timestamp filters are pushed down to the database. String filters are evaluated in
        Spark, since many databases ignore case or trailing spaces in comparisons.
        """
        source_table = schemas.resolve_table_name(table, self.table_names)
        source_schema = spark.read.jdbc(
            self.url, source_table, properties=self._properties()
        ).schema
        matched = schemas.match_columns(table, source_schema, self.column_names)
        df = self._scan(
            spark,
            table,
            source_table,
            {declared.name: source_name for source_name, declared in matched.items()},
        )
        columns = []
        for source_name, declared in matched.items():
            column = col(source_name).cast(declared.dataType)
            if declared.dataType == schemas.TEXT:
                # The no-op concat prevents predicate pushdown, which Spark applies only to plain columns.
                column = concat(column, lit(""))
            columns.append(column.alias(declared.name))
        return df.select(*columns)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if needed. Each partition is written in its own transaction."""
        properties = {"numPartitions": str(self.connections), **self._properties()}
        df.write.jdbc(
            self.url,
            self.table_names.get(table, table),
            mode="append",
            properties=properties,
        )

    def _scan(
        self,
        spark: SparkSession,
        table: str,
        source_table: str,
        source_columns: Mapping[str, str],
    ) -> DataFrame:
        properties = self._properties()
        if table == schemas.STORED_CUTS:
            predicates = self._key_prefixes(source_columns["cut_key"])
            return spark.read.jdbc(
                self.url, source_table, predicates=predicates, properties=properties
            )
        defaults = (
            column
            for column in schemas.get_table_setting(table, SPLIT_COLUMNS) or ()
            if column in source_columns
        )
        if column := schemas.get_table_setting(table, self.split_columns) or next(
            defaults, None
        ):
            properties |= self._ranges(
                spark, source_table, source_columns.get(column, column)
            )
        return spark.read.jdbc(self.url, source_table, properties=properties)

    def _ranges(
        self, spark: SparkSession, source_table: str, column: str
    ) -> dict[str, str]:
        quoted = self._quote(column)
        query = f"(SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest FROM {source_table}) bounds"
        bounds_df = spark.read.jdbc(self.url, query, properties=self._properties())
        lower_bound, upper_bound = bounds_df.select(
            *(col(bound).cast("string") for bound in bounds_df.columns)
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": str(self.connections),
        }

    def _key_prefixes(self, column: str) -> list[str]:
        """Build partition predicates on the key's first digit, since the output table has only string columns."""
        key = self._quote(column)
        num_partitions = min(self.connections, len(digits))
        predicates = [
            " OR ".join(f"{key} LIKE '{digit}%'" for digit in digits[i::num_partitions])
            for i in range(1, num_partitions)
        ]
        return [
            *predicates,
            f"{key} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})",
        ]

    def _quote(self, column: str) -> str:
        return (
            f"`{column}`"
            if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else f'"{column}"'
        )

    def _properties(self) -> dict[str, str]:
        settings = {"fetchsize": FETCH_SIZE, "batchsize": FETCH_SIZE, **self.options}
        credentials = {"user": self.user, "password": self.password}
        return {
            name: str(value)
            for name, value in {**credentials, **settings}.items()
            if value is not None
        }


@contextmanager
def embedded_database(spark: SparkSession, connections: int = 2) -> Iterator[Database]:
    """Create an in-memory Derby database for trial runs, and drop it when the ``with`` block exits.

    It runs in the driver JVM and opens no port, so cluster executors can't reach it.
    """
    if not is_single_process(spark):
        raise RuntimeError(
            "An embedded database needs a local session. Pass the settings of a real database."
        )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tagreel_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url, connections=connections)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
