"""Load targets for staging tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from os.path import commonprefix
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tillroll.sources.tables import VersionedTable

_MIN_KEY_WIDTH = 255
_BOUNDARY_DIGITS = 8


class Target(Protocol):
    """Interface for overwriting and reading tables by name."""

    def replace(self, name: str, df: DataFrame) -> None: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class FolderTarget:
    """A target that stores versioned tables under a root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root.rstrip('/')}/{name}")

    def replace(self, name: str, df: DataFrame) -> None:
        self.table(name).replace(df)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()


@dataclass(frozen=True)
class DatabaseTarget:
    """A JDBC target that reads and writes each table over ``connections`` parallel connections.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source. Unlike a
    versioned table, a database table can be left partially written by a failed load.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    connections: int = 8

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table and index its first column, which must be a non-null string ID."""
        key = df.columns[0]
        key_width = max(df.agg(F.max(length(key))).first()[0] or 0, _MIN_KEY_WIDTH)
        df.write.options(
            batchsize=self.batch_size,
            numPartitions=self.connections,
            createTableColumnTypes=f"{key} VARCHAR({key_width})",
        ).jdbc(self.url, name, mode="overwrite", properties=dict(self.options))
        self._execute(f"CREATE INDEX {name}_key ON {name} ({self._quoted(key)})")

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, with one range of the indexed ID per connection."""
        table_df = self._select(name)
        key = self._quoted(table_df.columns[0])
        min_max_df = self._select(
            f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {name}) ids"
        )
        bounds = [
            f"'{bound}'"
            for bound in hex_range_boundaries(*min_max_df.first(), self.connections)
        ]
        if not bounds:
            return table_df
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        first_range = f"{key} < {bounds[0]} OR {key} IS NULL"
        last_range = f"{key} >= {bounds[-1]}"
        return self._select(name, [first_range, *inner_ranges, last_range])

    def _select(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = dict(self.options)
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _quoted(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()


def hex_range_boundaries(
    low: str | None, high: str | None, num_ranges: int
) -> list[str]:
    """Return ascending hex boundaries that split the IDs from ``low`` to ``high`` evenly.

    The order holds in any collation, so each row falls in exactly one range even with non-hex IDs.
    """
    low, high = (re.match("[0-9a-f]*", bound or "")[0] for bound in (low, high))
    prefix = commonprefix([low, high])
    start, stop = (
        int(
            bound[len(prefix) :].ljust(_BOUNDARY_DIGITS, pad_char)[:_BOUNDARY_DIGITS],
            16,
        )
        for bound, pad_char in ((low, "0"), (high, "f"))
    )
    bounds = {start + (stop - start) * i // num_ranges for i in range(1, num_ranges)}
    return [f"{prefix}{bound:0{_BOUNDARY_DIGITS}x}" for bound in sorted(bounds)]
