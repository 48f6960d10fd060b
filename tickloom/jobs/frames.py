"""Validate ingested frames and route them to the trades or quarantine table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.operators.frames import ACCEPTED, validate_contract
from tickloom.schemas import REJECTED_FRAME, TRADE, TRADE_RECORD
from tickloom.sources.storage import Location
from tickloom.sources.tables import AppendTable


class RoutedFrames(NamedTuple):
    trades: AppendTable
    quarantine: AppendTable

    def verdicts(self) -> DataFrame:
        """Return each frame's validation result, with trade columns for accepted frames."""
        accepted = self.trades.read().select(
            *alias_columns(frame_id="arrival_id", verdict=F.lit(ACCEPTED)),
            *TRADE_RECORD.names
        )
        rejected = self.quarantine.read().select(
            "frame_id", F.col("reason").alias("verdict")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)


def route_frames(frames: DataFrame, output_dir: Location) -> RoutedFrames:
    """Append new valid frames as trades; quarantine new invalid ones with their text and reason."""
    trades = AppendTable(output_dir / "trades", TRADE).create()
    quarantine = AppendTable(output_dir / "rejected_frames", REJECTED_FRAME).create()
    new_frames = trades.absent(
        quarantine.absent(frames, ["frame_id"]).withColumn(
            "arrival_id", F.col("frame_id")
        ),
        ["arrival_id"],
    )
    validated = validate_contract(new_frames).withColumnRenamed("verdict", "reason")
    trades.append_or_reject(validated, quarantine, where=F.col("reason") != ACCEPTED)
    return RoutedFrames(trades, quarantine)
