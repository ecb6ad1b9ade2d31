"""JDBC table source for the operational database."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quietbid.config import HISTORY_START
from quietbid.schemas import TABLES


@dataclass(frozen=True)
class JdbcTables:
    """Reads tables over JDBC and conforms them to their declared schemas.

    ``options`` are Spark JDBC options and must include ``url``. ``names`` maps a table (``"price_feed"``)
    or column (``"price_feed.close_price"``) to its name in the source database, where that differs.
    Tables with a ``trade_date`` are read in parallel as ``connections`` date-range partitions.
    ``first_day`` and ``last_day`` only set the partition boundaries; they do not filter rows.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    first_day: dt.date = HISTORY_START
    last_day: dt.date = field(default_factory=dt.date.today)

    def __getitem__(self, name: str) -> DataFrame:
        return self.declared(
            name,
            self.spark.read.format("jdbc").options(**self.read_options(name)).load(),
        )

    def read_options(self, name: str) -> dict[str, str]:
        """Build the JDBC read options for a table."""
        options = {
            "fetchsize": "10000",
            **self.options,
            "dbtable": self.names.get(name, name),
        }
        if "trade_date" in TABLES[name].columns:
            options |= {
                "partitionColumn": self._source_column(name, "trade_date"),
                "lowerBound": self.first_day.isoformat(),
                "upperBound": self.last_day.isoformat(),
                "numPartitions": str(self.connections),
            }
        return options

    def declared(self, name: str, source_df: DataFrame) -> DataFrame:
        """Select, cast and rename source columns to match the table's declared schema."""
        return source_df.select(
            *(
                col(self._source_column(name, f.name)).cast(f.type).alias(f.name)
                for f in TABLES[name].fields
            )
        )

    def _source_column(self, table: str, column: str) -> str:
        return self.names.get(f"{table}.{column}", column)
