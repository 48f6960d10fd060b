"""Online scoring and training of the anomaly model on streaming bars."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.models.online import update_model, score_prequential
from tickloom.operators.bars import flag_anomalies
from tickloom.operators.trades import is_future_dated, filter_valid_trades
from tickloom.schemas import BAR_KEY
from tickloom.sources.storage import Location, cached
from tickloom.sources.tables import AppendTable, KeyedTable
from tickloom.streaming.bars import WATERMARK_DELAY, aggregate_streaming_bars
from tickloom.streaming.job import StreamJob


def online_model_job(
    records: DataFrame,
    model_table: KeyedTable,
    scores_table: AppendTable,
    checkpoint: Location,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that scores each bar when its window closes, then updates the model with it.

    The model is stored in a table, so it persists across checkpoints and can be queried. A retried
    batch reads the model state from before its first attempt, so no bar is trained on twice.
    """

    def score_and_update(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            if batch_df.count():
                prior_state = model_table.read_keys(batch_df, before=load_id)
                scores_table.append(score_prequential(batch_df, prior_state), load_id)
                model_table.upsert(update_model(batch_df, prior_state), load_id)

    bars = flag_anomalies(
        aggregate_streaming_bars(
            filter_valid_trades(records).filter(~is_future_dated()), lateness
        )
    )
    closed_bars = bars.select(*BAR_KEY, "trade_count", "price_swing_pct")
    return StreamJob(closed_bars, score_and_update, checkpoint, mode="append")
