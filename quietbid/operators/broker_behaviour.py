"""Reports on the brokers behind the flow signals, individually and in groups with similar trading patterns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    last,
    least,
    lit,
    product,
    size,
    trunc,
    unix_date,
)

from quietbid.functions.frames import MONTH_ROWS, cumulative_window
from quietbid.functions.numeric import sum_or_zero
from quietbid.operators.edge import (
    OUTCOME_COLUMN,
    with_edge_metrics,
    filter_known_outcomes,
    outcome_aggregates,
)
from quietbid.operators.features import forward_returns
from quietbid.scaling.components import connected_components
from quietbid.scaling.joins import with_share
from quietbid.scaling.medians import aggregate_with_median
from quietbid.scaling.scratch import materialize
from quietbid.scaling.set_join import set_similarity_join
from quietbid.schemas import TICKER_DAY

_POSITION_KEY = ["ticker", "broker_code"]
_BROKER_DAY_KEY = [*TICKER_DAY, "broker_code"]


def net_buying_days(net_flows: DataFrame) -> DataFrame:
    """Sum net value per ticker, day and broker, and keep the days with net buying."""
    daily_net = (
        net_flows.dropna(subset=_BROKER_DAY_KEY)
        .groupBy(_BROKER_DAY_KEY)
        .agg(F.sum("net_value").alias("net_value"))
    )
    return daily_net.filter("net_value > 0")


def broker_league_table(net_flows: DataFrame, broker_days: DataFrame) -> DataFrame:
    """Compute each broker's monthly turnover, net flow, ticker count, market share and days as a ticker's top buyer."""
    month = trunc("trade_date", "month").alias("month_start")
    monthly_totals = (
        net_flows.dropna(subset=_BROKER_DAY_KEY)
        .groupBy(month, "broker_code", "is_foreign")
        .agg(
            count_distinct("ticker").alias("n_tickers"),
            *(
                sum_or_zero(f"cast({name} AS decimal(38, 0))").alias(name)
                for name in ("gross_value", "net_value")
            ),
        )
    )
    top_buyer_counts = (
        broker_days.groupBy(month, "top_buyer_code")
        .count()
        .toDF("month_start", "broker_code", "n_top_buyer_days")
    )
    market_shares = with_share(
        monthly_totals, ["month_start"], "gross_value", "market_share"
    )
    return market_shares.join(
        top_buyer_counts, ["month_start", "broker_code"], "left"
    ).fillna({"n_top_buyer_days": 0})


def broker_follow_edge(net_flows: DataFrame, features: DataFrame) -> DataFrame:
    """Aggregate the 20-row forward returns after each broker's net buying days, to identify informed brokers."""
    outcomes = filter_known_outcomes(
        features.withColumns(forward_returns([MONTH_ROWS]))
    )
    buy_outcomes = (
        net_buying_days(net_flows)
        .join(outcomes, TICKER_DAY)
        .select("broker_code", "net_value", OUTCOME_COLUMN)
    )
    weighted_return = expr(
        f"sum(net_value * {OUTCOME_COLUMN}) / sum(double(net_value)) AS weighted_{OUTCOME_COLUMN}"
    )
    aggregated = aggregate_with_median(
        buy_outcomes,
        ["broker_code"],
        OUTCOME_COLUMN,
        f"med_{OUTCOME_COLUMN}",
        *outcome_aggregates(),
        weighted_return,
    )
    return with_edge_metrics(aggregated).selectExpr(
        "broker_code",
        "n_obs",
        "win_rate",
        f"avg_ret AS avg_{OUTCOME_COLUMN}",
        f"weighted_{OUTCOME_COLUMN}",
        f"med_{OUTCOME_COLUMN}",
    )


def broker_inventory_cost(summary: DataFrame) -> DataFrame:
    """Compute each broker's open position per ticker: lots held, opening date and average cost per share.

    A position starts at 0 and is floored at 0, so it equals the running sum of net lots minus that sum's
    running minimum, if negative. Sales do not change the average cost, and each purchase scales the weight of
    earlier prices by (lots held before) / (lots held after). Both use window functions, so no loop is needed.
    """
    amount_columns = ["buy_lot", "buy_value", "sell_lot", "sell_value"]
    daily_trades = (
        summary.dropna()
        .filter(least(*amount_columns) >= 0)
        .groupBy(_BROKER_DAY_KEY)
        .agg(
            expr("sum(buy_lot) - sum(sell_lot) AS change"),
            expr("try_divide(sum(buy_value), 1e2 * sum(buy_lot)) AS share_price"),
        )
    )

    position_window = Window.partitionBy(_POSITION_KEY).orderBy("trade_date")
    running_window = cumulative_window(position_window)
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    purchases = (
        daily_trades.withColumn("balance", F.sum("change").over(running_window))
        .withColumn(
            "held",
            col("balance") - least(F.min("balance").over(running_window), lit(0)),
        )
        .withColumns(
            {
                "held_lots": last("held").over(full_window),
                "held_since": expr(
                    "max(if(change > 0 AND held = change, trade_date, NULL))"
                ).over(full_window),
            }
        )
        .filter("held_lots > 0 AND change > 0 AND trade_date >= held_since")
    )

    newest_first = Window.partitionBy(_POSITION_KEY).orderBy(desc("trade_date"))
    later_purchases = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    dilution = coalesce(
        product(expr("(held - change) / held")).over(later_purchases), lit(1.0)
    )
    return (
        purchases.withColumn(
            "cost_share", expr("share_price * (change / held)") * dilution
        )
        .groupBy(_POSITION_KEY)
        .agg(
            F.max("held_lots").alias("held_lots"),
            F.sum("cost_share").alias("avg_cost"),
            F.max("held_since").alias("held_since"),
        )
    )


def buyer_rings(
    net_flows: DataFrame,
    min_shared_days: int = 10,
    min_similarity: Fraction = Fraction(2, 5),
) -> DataFrame:
    """Find brokers that repeatedly buy a ticker on the same days, as when one large investor splits its orders.

    Two brokers are linked in a ticker if they share at least ``min_shared_days`` buying days, with a
    Jaccard similarity of at least ``min_similarity``. A ring is a connected component of that graph.
    """
    buyers = (
        net_buying_days(net_flows)
        .groupBy(_POSITION_KEY)
        .agg(collect_list(unix_date("trade_date")).alias("days"))
    )
    regular_buyers = materialize(
        buyers.filter(size("days") >= min_shared_days), "regular-buyers"
    )
    similar_pairs = set_similarity_join(
        regular_buyers, "ticker", "broker_code", "days", min_shared_days, min_similarity
    )
    members = connected_components(similar_pairs, "ticker", "first", "second").toDF(
        "ticker", "broker_code", "ring_code"
    )
    ring_sizes = members.groupBy("ticker", "ring_code").agg(
        count("*").alias("ring_size")
    )
    return (
        members.join(ring_sizes, ["ticker", "ring_code"])
        .join(
            regular_buyers.select(
                *_POSITION_KEY, size("days").cast("long").alias("n_buying_days")
            ),
            _POSITION_KEY,
        )
        .select(*_POSITION_KEY, "ring_code", "ring_size", "n_buying_days")
    )
