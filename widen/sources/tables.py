"""Reading the source tables from Parquet, raw or prefixed.

Tables are stored one Parquet dataset per table, ``<root>/<table>.parquet``. Reads
are lazy: the schema comes from the Parquet footers and Catalyst pushes column
pruning and filters from later operators down into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.columns import check_unique, prefix
from widen.sources.catalog import HUMAN_ANNOTATIONS, OPTIONAL_PREFIXES, SPLIT_COLUMNS, TABLE_PREFIXES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table as stored, with its discovered schema and original column names."""
    return spark.read.parquet(table_path(root, table))


def read_prefixed(spark: SparkSession, root: str, table: str, pfx: str | None = None) -> DataFrame:
    """The table with every column renamed ``prefix + name`` (default: catalogue prefix)."""
    return prefix(read_raw(spark, root, table), pfx if pfx is not None else TABLE_PREFIXES[table])


class Sources:
    """Lazily read, memoised source tables of one root folder.

    ``raw(t)`` gives the stored table; ``pre(t)`` the prefixed one. Memoising the
    DataFrame objects lets Spark reuse exchanges for a table read twice in one plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = {}
        self._pre: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.root, table)
        return self._raw[table]

    def pre(self, table: str) -> DataFrame:
        if table not in self._pre:
            self._pre[table] = prefix(self.raw(table), (TABLE_PREFIXES | OPTIONAL_PREFIXES)[table])
        return self._pre[table]

    def annotation(self, source: str) -> DataFrame:
        """The prefixed rows of one human annotation source, with the columns it fills."""
        if source not in self._pre:
            pfx, columns = HUMAN_ANNOTATIONS[source]
            rows = self.raw("human_annotation").where(F.col("source") == source)
            self._pre[source] = prefix(rows.select("id", "human_gene_id", *columns), pfx)
        return self._pre[source]


class JdbcSources(Sources):
    """The same interface over a relational database: each table is read with a
    ranged, parallel JDBC scan split on its catalogue split column (bounds read from
    the table), so every plan and build runs unchanged on database sources."""

    def __init__(self, spark: SparkSession, conn, num_partitions: int = 8):
        super().__init__(spark, conn.url)
        self.conn = conn
        self.num_partitions = num_partitions

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            from widen.sources.jdbc import read_jdbc
            self._raw[table] = read_jdbc(self.spark, self.conn, table, column=SPLIT_COLUMNS.get(table, "id"),
                                         num_partitions=self.num_partitions)
        return self._raw[table]


def load_prefixed(spark: SparkSession, root: str, tables: Iterable[str] | None = None,
                  register: bool = True) -> dict[str, DataFrame]:
    """Read each table with its schema, prefix it, check that no two prefixed columns
    share a name across all tables, and (optionally) register each as a temp view
    named after the table so SQL can refer to it."""
    tables = list(tables or TABLE_PREFIXES)
    frames = {t: read_prefixed(spark, root, t) for t in tables}
    check_unique([c for df in frames.values() for c in df.columns], "prefixed source")
    if register:
        for t, df in frames.items():
            df.createOrReplaceTempView(t)
    return frames
