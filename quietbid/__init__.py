"""Accumulation signals and risk sizing for daily equity data, on Spark."""

from quietbid.config import ScoreConfig, SizingConfig
from quietbid.session import build_session
from quietbid.sources.tables import ParquetTables
from quietbid.sources.warehouse import Warehouse

__all__ = ["ParquetTables", "ScoreConfig", "SizingConfig", "Warehouse", "build_session"]
