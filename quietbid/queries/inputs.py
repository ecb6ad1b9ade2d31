"""Input tables and common intermediate DataFrames for queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quietbid.operators import broker_flow
from quietbid.operators.edge import OUTCOME_COLUMN, compute_edge_by_label
from quietbid.operators.panels import latest_per_ticker
from quietbid.operators.scoring import SCORE_COLUMNS, score_history
from quietbid.operators.signals import signal_panel
from quietbid.operators.sizing import position_sizing
from quietbid.operators.watchlist import watchlist
from quietbid.scaling.scratch import materialize, shared_path
from quietbid.schemas import TABLES, TICKER_DAY
from quietbid.sources.landing import LandingArea
from quietbid.sources.tables import ParquetTables
from quietbid.sources.warehouse import Warehouse
from quietbid.streaming.runner import replay_as_stream

LABELLED_DAY = [*TICKER_DAY, "bandar_score", "signal_label"]
LABELLED_OUTCOME = ["signal_label", OUTCOME_COLUMN]

_SERVED_COLUMNS = [*LABELLED_DAY, "close_price", "persist_days_20d", "ret_20d"]


class Inputs(ParquetTables):
    """Query inputs. Score methods take a column list so that only those columns are materialized and shuffled."""

    def signals(self) -> DataFrame:
        return signal_panel(self["market_data"], self["expert_scores"])

    def scores(self, columns: Sequence[str] = tuple(SCORE_COLUMNS)) -> DataFrame:
        return score_history(self.signals(), columns=columns)

    def edge(self) -> DataFrame:
        return compute_edge_by_label(self.scores(LABELLED_OUTCOME))

    def scores_and_edge(self, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the scores, materialized to avoid recomputation, and their edge statistics per label."""
        scores_df = materialize(self.scores([*columns, OUTCOME_COLUMN]), "scores")
        return scores_df, compute_edge_by_label(scores_df)

    def watchlist(self, *, for_upstream_labels: bool = False) -> DataFrame:
        """Build the watchlist.

        The upstream label lookup reads the latest scores twice, so ``for_upstream_labels`` materializes them first.
        """
        scores_df = self.scores([*_SERVED_COLUMNS, "avg_value_20d"])
        if for_upstream_labels:
            scores_df = materialize(latest_per_ticker(scores_df), "latest-scores")
        return watchlist(scores_df, self["issuers"], self["stock_scores"])

    def position_sizing(self) -> DataFrame:
        return position_sizing(*self.scores_and_edge([*_SERVED_COLUMNS, "vol_20d"]))

    def broker_net(self) -> DataFrame:
        return broker_flow.broker_net(self["broker_summary"], self["brokers"])

    def broker_days(self) -> DataFrame:
        return broker_flow.daily_broker_agg(self.broker_net())

    def flow_signals(self) -> DataFrame:
        return broker_flow.broker_flow_signals(self.broker_days(), self["market_data"])

    def broker_scores(
        self, columns: Sequence[str] = broker_flow.BROKER_SCORE_COLUMNS
    ) -> DataFrame:
        return broker_flow.broker_score(self.flow_signals(), columns=columns)

    def stream(self, name: str) -> DataFrame:
        return replay_as_stream(self[name], TABLES[name])

    def landing_area(self, path_pattern: str = "%") -> LandingArea:
        """Create a landing area from the files archived in ``staged_lines`` whose paths match the LIKE pattern."""
        landing = self.empty_landing_area()
        landing.restore(
            self["staged_lines"].filter(col("file_path").like(path_pattern))
        )
        return landing

    def empty_landing_area(self) -> LandingArea:
        return LandingArea(self.spark, shared_path(self.spark, "landing"))

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, shared_path(self.spark, "warehouse"))
