"""Build the split-adjusted price history table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quietbid.operators.splits import adjust_for_splits
from quietbid.sources.warehouse import MONTH_PARTITION_EXPR, Warehouse


def store_adjusted_prices(
    warehouse: Warehouse, market: DataFrame, actions: DataFrame
) -> DataFrame:
    """Overwrite and return ``adjusted_prices``. It is rebuilt from the loaded prices, so no split is applied twice."""
    with warehouse.update() as txn:
        return txn.replace(
            "adjusted_prices", adjust_for_splits(market, actions), MONTH_PARTITION_EXPR
        )
