"""Price premiums of margin trades over the spot market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.numbers import percent_change
from tickloom.operators.ordering import running_max, with_running_aggregates
from tickloom.operators.trades import filter_valid_trades
from tickloom.schemas import MESSAGE_POSITION
from tickloom.sources.storage import materialize


def compute_spot_premiums(margin: DataFrame, spot: DataFrame) -> DataFrame:
    """Compare each valid margin trade with its symbol's latest spot price at or before the trade.

    The as-of join is a running maximum over both topics in time order, which avoids a pairwise
    join and lets hot symbols be processed in blocks. Among spot trades with the same timestamp,
    the last one in the topic is used.
    """
    quote_cols = ["trade_time_ms", *MESSAGE_POSITION, "price"]
    spot_trades, margin_trades = (
        filter_valid_trades(records).select(
            "symbol", *quote_cols, F.lit(is_margin).alias("is_margin")
        )
        for records, is_margin in ((spot, False), (margin, True))
    )
    matched = with_running_aggregates(
        materialize(spot_trades.union(margin_trades)),
        ["symbol"],
        ["trade_time_ms", "is_margin"],
        {"spot": running_max(F.when(~F.col("is_margin"), F.struct(*quote_cols)))},
    )
    return matched.filter("is_margin").select(
        *MESSAGE_POSITION,
        "symbol",
        "trade_time_ms",
        *alias_columns(
            margin_price="price",
            spot_price="spot.price",
            spot_age_ms=F.col("trade_time_ms") - F.col("spot.trade_time_ms"),
            premium_pct=percent_change("price", "spot.price"),
        ),
    )
