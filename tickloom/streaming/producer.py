"""Producer job that validates raw frames and publishes trades as keyed binary messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.record_schema import RecordSchema
from tickloom.operators.frames import (
    ACCEPTED,
    select_accepted_trades,
    validate_contract,
    rejected_frames,
    with_string_fields,
    drop_accepted_text,
)
from tickloom.operators.messages import optional_text_columns, build_trade_messages
from tickloom.sources.frames import assign_frame_ids
from tickloom.sources.storage import Location, cached
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import Topic
from tickloom.streaming.job import StreamJob

_log = logging.getLogger(__name__)

FRAME_COUNTS_OBSERVATION = "frames"


def producer_job(
    frames: DataFrame,
    topic: Topic,
    schema: RecordSchema,
    quarantine: AppendTable,
    checkpoint: Location,
) -> StreamJob:
    """Build a job that publishes frames meeting the trade contract and quarantines the rest.

    Quarantined frames include a rejection reason. Each batch's accepted and rejected counts are
    logged and reported in the query progress as the observed metric ``frames``. The schema's
    optional text fields are populated from the frames.
    """
    if topic is None or schema is None:
        raise ValueError("the producer needs a topic and a write schema")
    is_accepted = F.col("verdict") == ACCEPTED
    count_exprs = F.count_if(is_accepted).alias("accepted"), F.count_if(
        ~is_accepted
    ).alias("rejected")
    optional_columns = optional_text_columns(schema)

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            accepted_count, rejected_count = batch_df.agg(*count_exprs).first()
            frames_with_ids = assign_frame_ids(batch_df)
            if rejected_count:
                quarantine.append(rejected_frames(frames_with_ids), load_id)
            if accepted_count:
                trades = select_accepted_trades(
                    frames_with_ids, *optional_columns.values()
                )
                topic.publish(build_trade_messages(trades, schema), load_id)
        _log.info(
            "load %s: %d frames accepted, %d rejected",
            load_id,
            accepted_count,
            rejected_count,
        )

    validated = drop_accepted_text(
        validate_contract(with_string_fields(frames, optional_columns))
    )
    return StreamJob(
        validated.observe(FRAME_COUNTS_OBSERVATION, *count_exprs),
        route_batch,
        checkpoint,
        mode="append",
    )
