"""The declared dimensions and measures of the two views, and aggregation by them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col


@dataclass(frozen=True)
class Measure:
    """A figure of a view and the SQL aggregate that sums it up."""

    aggregate: str
    meaning: str


@dataclass(frozen=True)
class ViewModel:
    """What may be asked of a view: each dimension with its meaning, and each measure."""

    view: str
    dimensions: Mapping[str, str]
    measures: Mapping[str, Measure]


WATCHLIST = ViewModel(
    "watchlist",
    dimensions={
        "ticker": "exchange code; one row each",
        "company_name": "the issuer's name",
        "sector": "the issuer's sector, as spelled in the dimension",
        "signal_label": "regime read from price and volume patterns, not from order flow",
        "src_bandar_signal": "the upstream large-player signal of that day, often missing",
        "src_smart_money_label": "the upstream smart-money label of that day, often missing",
        "trade_date": "the ticker's last scored day",
    },
    measures={
        "bandar_score": Measure(
            "avg", "accumulation score from 0 to 100, ranked against that day's market"
        ),
        "persist_days_20d": Measure(
            "avg", "days out of the last 20 on which buying outweighed selling"
        ),
        "ret_20d_pct": Measure("avg", "price change over the last 20 rows, in percent"),
        "avg_value_20d": Measure(
            "avg", "mean daily traded value over the last 20 rows, in rupiah"
        ),
    },
)

POSITION_SIZING = ViewModel(
    "position_sizing",
    dimensions={
        "ticker": "exchange code; one row each",
        "signal_label": "the label whose measured edge sizes the ticker",
        "sizing_caveat": "the first reason to distrust the weight, or OK",
    },
    measures={
        "suggested_weight": Measure(
            "avg", "share of the portfolio after haircuts and the cap"
        ),
        "kelly_full": Measure("avg", "full Kelly fraction, 0 without an edge"),
        "win_rate": Measure("avg", "share of the label's forward returns above 0"),
        "payoff_ratio": Measure("avg", "the label's mean win over its mean loss"),
        "edge_sample_size": Measure("max", "observations behind the label's edge"),
    },
)

MODELS = {model.view: model for model in (WATCHLIST, POSITION_SIZING)}


def query_metrics(
    view: DataFrame,
    model: ViewModel,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Aggregate ``measures``, or all of them, by the dimensions ``by`` over the rows that pass ``where``.

    Raises ``ValueError`` for any name that the model does not declare, in the filter too.
    """
    measures = list(measures or model.measures)
    _validate_names(measures, model.measures, f"measure of {model.view}")
    _validate_names(by, model.dimensions, f"dimension of {model.view}")
    # The alias keeps a filter from reaching back to columns that the projection left out.
    declared = view.select(*model.dimensions, *model.measures).alias(model.view)
    if where is not None:
        try:
            declared = declared.filter(where)
        except AnalysisException as error:
            raise ValueError(
                f"not a filter on the declared names of {model.view}: {where}"
            ) from error
    aggregates = (
        call_function(model.measures[name].aggregate, col(name)).alias(name)
        for name in measures
    )
    return declared.groupBy(*by).agg(*aggregates)


def _validate_names(names: Sequence[str], declared: Collection[str], kind: str) -> None:
    for name in names:
        if name not in declared:
            raise ValueError(
                f"{name!r} is not a {kind}; choose from {', '.join(declared)}"
            )
