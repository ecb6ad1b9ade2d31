"""The command line: ``python -m quietbid <command>``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
import tomllib
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cached_property
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quietbid.config import HISTORY_START, ScoreConfig, SizingConfig
from quietbid.operators import lookup, metrics, screens, sizing
from quietbid.operators.extracts import extract_market_data
from quietbid.plans import (
    broker_mart,
    end_to_end,
    export,
    gates,
    load,
    refresh,
    saved_queries,
    signal_mart,
    upserts,
)
from quietbid.plans.adjusted_prices import store_adjusted_prices
from quietbid.plans.settle import consolidate_tables
from quietbid.queries.catalog import get_all_queries
from quietbid.schemas import BROKER_SUMMARY, PRICE_FEED
from quietbid.session import build_session
from quietbid.sources.jdbc import JdbcTables
from quietbid.sources.landing import LandingArea
from quietbid.sources.tables import ParquetTables, Tables, create_small_df
from quietbid.sources.warehouse import MissingTableError, Warehouse
from quietbid.streaming import alerts, brokers, prices, staged_files
from quietbid.streaming.runner import read_parquet_stream

_SCREENS = {
    "stealth": ("watchlist", screens.stealth_accumulation_screen),
    "strict-stealth": ("watchlist", screens.strict_stealth_screen),
    "persistent": ("watchlist", screens.persistent_accumulation_screen),
    "quiet-liquid": ("watchlist", screens.quiet_liquid_watchlist),
    "distribution": ("watchlist", screens.distribution_warning),
    "distribution-by-sector": ("watchlist", screens.sector_distribution_warning),
    "real-edge": ("position_sizing", screens.sizing_with_real_edge),
    "disclosure": ("position_sizing", screens.edge_disclosure),
}
# Each is passed on, if given, as the screen's parameter of the same name.
_SCREEN_SETTINGS = {
    "sector": {"help": "only this sector"},
    "limit": {"type": int, "help": "most rows to return"},
    "min_value": {"type": float, "help": "least mean traded value"},
    "min_persist_days": {"type": int, "help": "fewest accumulation days"},
    "max_abs_ret_pct": {"type": float, "help": "largest price move in percent"},
    "sort_by": {"help": "column to order by"},
    "ascending": {
        "action": "store_const",
        "const": True,
        "help": "order from the least",
    },
}


class Run:
    """One invocation. The public methods without arguments are the commands."""

    def __init__(self, args: argparse.Namespace, spark: SparkSession | None) -> None:
        self.args = args
        self._given_session = spark
        self.settings = (
            tomllib.loads(Path(args.settings).read_text(encoding="utf-8"))
            if args.settings
            else {}
        )
        self.scoring = ScoreConfig(**self.settings.get("scoring", {}))
        self.sizing = SizingConfig(**self.settings.get("sizing", {}))
        self.exit_code = 0

    @cached_property
    def spark(self) -> SparkSession:
        return self._given_session or build_session()

    @cached_property
    def landing(self) -> LandingArea:
        return LandingArea(self.spark, self._required("landing"))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._required("warehouse"))

    @cached_property
    def inputs(self) -> Tables:
        return (
            ParquetTables(self.spark, self.args.tables)
            if self.args.tables
            else self.warehouse
        )

    @cached_property
    def operational(self) -> Tables:
        if "database" in self.settings and not self.args.tables:
            return JdbcTables(self.spark, **self.settings["database"])
        return ParquetTables(self.spark, self._required("tables"))

    def export(self) -> DataFrame:
        """Export the operational tables into the landing area."""
        return export.export_source_tables(
            self.operational, self.landing, self.args.since, self.args.delivery
        )

    def export_brokers(self) -> None:
        """Export the broker summaries and the broker list into the landing area."""
        export.export_broker_tables(self.operational, self.landing, self.args.delivery)

    def convert(self) -> DataFrame:
        """Convert the landing area's tab-separated exports to comma files."""
        return export.convert_tsv_exports(self.landing).groupBy("csv_path").count()

    def files(self) -> DataFrame:
        """List the files in the landing area."""
        return self.landing.list_files(self.args.like).orderBy("relative_path")

    def load(self) -> DataFrame:
        """Load new and changed staged files, and settle the tables to one row per key."""
        report = load.load_staged_files(
            self.landing, self.warehouse, folder=self.args.folder
        )
        with self.warehouse.update() as draft:
            consolidate_tables(draft)
        return report

    def load_brokers(self) -> DataFrame:
        """Load new and changed broker files, and store the reports on them."""
        return end_to_end.load_broker_files(self.landing, self.warehouse)

    def merge_issuers(self) -> DataFrame:
        """Merge the active operational stocks into the stored issuer dimension."""
        return upserts.refresh_issuers(
            self.warehouse, self.operational["stocks"], self._stored_or_given("issuers")
        )

    def check(self) -> DataFrame:
        """Store the post-load quality reports. Findings never fail the command."""
        return gates.quality_gate(self.inputs, self.warehouse)

    def check_brokers(self) -> DataFrame:
        """Check the broker data, and exit with status 1 if it is unfit."""
        verdict = gates.broker_feed_gate(
            self.inputs, self.warehouse, self.args.allowance
        )
        self.exit_code = 0 if verdict.first().passed else 1
        return verdict

    def build(self) -> DataFrame:
        """Rebuild the signal mart."""
        return signal_mart.rebuild_signal_mart(
            self.inputs, self.warehouse, self.scoring, self.sizing
        )

    def build_brokers(self) -> DataFrame:
        """Rebuild the broker mart."""
        return broker_mart.rebuild_broker_mart(
            self.inputs, self.warehouse, self.scoring, self.sizing
        )

    def run(self) -> DataFrame:
        """Load, check and build in one go."""
        return end_to_end.staged_files_to_views(
            self.landing, self.warehouse, self.scoring, self.sizing
        )

    def reload(self) -> DataFrame:
        """Like run, but report how many keys of each table were added, removed and changed."""
        return end_to_end.reload_files(
            self.landing, self.warehouse, self.scoring, self.sizing
        )

    def start(self) -> None:
        """Start a warehouse from ready-made tables."""
        end_to_end.initialize_warehouse(
            ParquetTables(self.spark, self._required("tables")),
            self.warehouse,
            self.scoring,
        )

    def update(self) -> DataFrame:
        """Merge the operational prices and stocks, then load, check and build."""
        return end_to_end.update_warehouse(
            self.operational, self.landing, self.warehouse, self.scoring, self.sizing
        )

    def adjust(self) -> DataFrame:
        """Store the prices adjusted for the listed splits that they still hold."""
        actions = self.operational["corporate_actions"]
        return store_adjusted_prices(
            self.warehouse, self._stored_or_given("market_data"), actions
        )

    def refresh(self) -> DataFrame:
        """Apply the price feed to the stored prices and mart, and list the scores that changed."""
        bars = extract_market_data(self.operational["price_feed"], self.args.since)
        return refresh.incremental_score_refresh(
            self.warehouse, bars, self._prepare_refresh()
        )

    def stream(self) -> None:
        """Run a continuous job on the files that arrive in an inbox or the landing area."""
        inbox = self._inbox
        warehouse = self.warehouse
        every = self.args.every
        start = {
            "load": lambda: staged_files.stream_staged_load(
                self.landing, warehouse, every
            ),
            "prices": lambda: prices.stream_price_upsert(inbox(), warehouse, every),
            "features": lambda: prices.stream_price_features(inbox(), warehouse, every),
            "quality": lambda: prices.stream_feed_quality(inbox(), warehouse, every),
            "brokers": lambda: brokers.stream_broker_day_agg(
                inbox(), self.inputs["brokers"], warehouse, every
            ),
            "alerts": lambda: alerts.stream_watchlist_alerts(
                inbox(), self._prepare_refresh(), warehouse, every
            ),
        }
        start[self.args.job]().awaitTermination()

    def publish(self) -> None:
        """Register the two views in the catalog, for SQL users in other sessions."""
        signal_mart.publish_to_catalog(
            self._views(), self.warehouse, self.args.database
        )

    def sql(self) -> DataFrame:
        """Run SQL over the stored tables and, where their inputs are at hand, the two views."""
        stored = self.warehouse.snapshot()
        for name in stored:
            rows = (
                signal_mart.get_current_edge(stored)
                if name == "signal_edge"
                else stored[name]
            )
            rows.createOrReplaceTempView(name)
        with suppress(MissingTableError):
            self._views()
        return self.spark.sql(self.args.statement)

    def screen(self) -> DataFrame:
        """Ask one of the ready-made questions of the stored mart."""
        view, ask = _SCREENS[self.args.name]
        given = {
            name: value
            for name in _SCREEN_SETTINGS
            if (value := getattr(self.args, name)) is not None
        }
        if unknown := sorted(given.keys() - inspect.signature(ask).parameters.keys()):
            raise ValueError(
                f"the screen {self.args.name} takes no {', '.join(map(_option, unknown))}"
            )
        return ask(self._views()[view], **given)

    def saved(self) -> DataFrame:
        """Run the saved smoke queries and store their answers."""
        return saved_queries.run_saved_queries(self._views(), self.warehouse).summary

    def metrics(self) -> DataFrame:
        """Aggregate a view's declared measures by its declared dimensions."""
        view = self._views()[self.args.view]
        model = metrics.MODELS[self.args.view]
        return metrics.query_metrics(
            view, model, self.args.measures, self.args.by, self.args.where
        )

    def lookup(self) -> DataFrame:
        """Look tickers up in the score history."""
        numbered = list(enumerate(self.args.tickers, 1))
        requests = create_small_df(
            self.spark, numbered, "request_id bigint, ticker_text string"
        )
        return lookup.ticker_lookup(requests, self.warehouse["score_history"]).orderBy(
            "request_id"
        )

    def explain(self) -> DataFrame:
        """Show the evidence behind the weights of some tickers."""
        stored = self.warehouse.snapshot()
        edge = signal_mart.get_current_edge(stored)
        return sizing.explain_sizing(
            stored["score_history"], edge, self.sizing, self.args.tickers
        )

    def compact(self) -> None:
        """Rewrite tables that many small batches have fragmented, and print the folders that are no longer used."""
        with self.warehouse.update() as draft:
            in_step = signal_mart.is_in_sync(draft)
            for name in self.args.names:
                draft.compact(name)
            if in_step:
                signal_mart.mark_in_sync(draft)
        print(*self.warehouse.unused_folders(), sep="\n")

    def query(self) -> DataFrame:
        """Run one of the named queries straight from a folder of input tables."""
        return get_all_queries()[self.args.name](self.spark, self._required("tables"))

    def queries(self) -> None:
        """List the named queries."""
        for name, query in get_all_queries().items():
            print(f"{name:32} {inspect.getdoc(query)}")

    def _views(self) -> dict[str, DataFrame]:
        return signal_mart.publish_views(
            self.warehouse.snapshot(), self.inputs, self.sizing
        )

    def _prepare_refresh(self) -> DataFrame:
        """Store a baseline unless the mart is in step with stored prices; return the factor scores to use."""
        stored = self.warehouse.snapshot()
        expert = self._stored_or_given("expert_scores")
        if not signal_mart.is_in_sync(stored):
            scoring = (
                signal_mart.get_stored_score_config(stored)
                if "score_history" in stored
                else self.scoring
            )
            with self.warehouse.update() as draft:
                if "market_data" not in draft:
                    upserts.store_prices(draft, self.inputs["market_data"])
                signal_mart.build_from_stored(draft, scoring, expert)
        return expert

    def _stored_or_given(self, name: str) -> DataFrame:
        return (self.warehouse if name in self.warehouse.snapshot() else self.inputs)[
            name
        ]

    def _inbox(self) -> DataFrame:
        spec = BROKER_SUMMARY if self.args.job == "brokers" else PRICE_FEED
        return read_parquet_stream(self.spark, self._required("inbox"), spec)

    def _required(self, option: str) -> str:
        return getattr(self.args, option) or sys.exit(
            f"quietbid: this command needs --{option}"
        )


def _option(setting: str) -> str:
    return f"--{setting.replace('_', '-')}"


def build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--tables",
        help="folder of <table>.parquet inputs; without it, the warehouse's own tables",
    )
    shared.add_argument("--landing", help="root of the landing area")
    shared.add_argument("--warehouse", help="root of the stored tables")
    shared.add_argument(
        "--settings", help="TOML file with [scoring], [sizing] and [database] sections"
    )
    shared.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    shared.add_argument("--rows", type=int, default=20, help="rows to show")

    parser = argparse.ArgumentParser(
        prog="quietbid", description="Accumulation signals and risk sizing on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(method: Callable[[Run], DataFrame | None]) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=[shared], help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(method=method)
        return command

    since = {
        "type": dt.date.fromisoformat,
        "default": HISTORY_START,
        "help": "first trade date to take",
    }
    exporting = add(Run.export)
    exporting.add_argument("--since", **since)
    exporting.add_argument(
        "--delivery", default="export", help="folder under stage/ to write"
    )
    add(Run.export_brokers).add_argument(
        "--delivery", default="brokers", help="folder under stage/ to write"
    )
    add(Run.convert)
    add(Run.files).add_argument(
        "--like", default="%", help="SQL pattern for the relative path"
    )
    add(Run.load).add_argument(
        "--folder", default="stage", help="folder of the landing area to load from"
    )
    add(Run.load_brokers)
    add(Run.merge_issuers)
    add(Run.check)
    add(Run.check_brokers).add_argument(
        "--allowance", type=float, default=gates.IMBALANCE_TOLERANCE
    )
    add(Run.build)
    add(Run.build_brokers)
    add(Run.run)
    add(Run.reload)
    add(Run.start)
    add(Run.update)
    add(Run.adjust)
    add(Run.refresh).add_argument("--since", **since)
    streaming = add(Run.stream)
    streaming.add_argument(
        "job", choices=["load", "prices", "features", "quality", "brokers", "alerts"]
    )
    streaming.add_argument(
        "--inbox", help="folder in which Parquet files of the feed arrive"
    )
    streaming.add_argument(
        "--every", help='poll interval such as "1 minute"; without it, catch up and end'
    )
    add(Run.publish).add_argument(
        "database", help="an existing database of the session catalog"
    )
    add(Run.sql).add_argument("statement")
    screening = add(Run.screen)
    screening.add_argument("name", choices=_SCREENS)
    for setting, described in _SCREEN_SETTINGS.items():
        screening.add_argument(_option(setting), **described)
    add(Run.saved)
    measuring = add(Run.metrics)
    measuring.add_argument("view", choices=metrics.MODELS)
    measuring.add_argument("--measures", nargs="+")
    measuring.add_argument("--by", nargs="+", default=[])
    measuring.add_argument("--where")
    add(Run.lookup).add_argument("tickers", nargs="+")
    add(Run.explain).add_argument("tickers", nargs="+")
    add(Run.compact).add_argument("names", nargs="*", metavar="table")
    add(Run.query).add_argument("name", choices=get_all_queries(), metavar="name")
    add(Run.queries)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    try:
        run = Run(args, spark)
        result = args.method(run)
    except (ValueError, MissingTableError, AnalysisException) as mistake:
        sys.exit(f"quietbid: {mistake}")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return run.exit_code
