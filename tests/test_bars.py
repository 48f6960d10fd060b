from math import nan

import pytest

from tests.comparison import assert_same_rows
from tests.rows import FORCE_LARGE_DATA_CONFIG, to_dataframe, make_bar, minute, trade
from tickloom.operators.assets import deduplicate_assets
from tickloom.operators.bars import finalize_bars, build_trade_bars
from tickloom.operators.revisions import find_inconsistent_bars
from tickloom.operators.trades import filter_timestamped_trades
from tickloom.plans import bars, dashboard
from tickloom.schemas import ASSET, BAR, TRADE
from tickloom.session import temporary_settings
from tickloom.sources.storage import Location


def test_aggregates_trades_into_enriched_bars(spark):
    trades = [
        *(trade("A", 0, 100), trade("A", 59.999, 102, 3), trade("A", 60, 101, 2)),
        *(trade("exact", 1, 100), trade("exact", 2, 101.5)),
        *(trade("barely", 1, 10), trade("barely", 2, 10.15)),
        *(trade("zero", 1, 0), trade("zero", 2, 5)),
        *(trade("text", 1, "abc", 4), trade("text", 2, 7, "x")),
        *(trade("twice", 1, 3, 2), trade("twice", 1, 3, 2)),
        *(trade("nan", 1, 1), trade("nan", 2, "NaN")),
        trade("blank", 1, "None", "None"),
        *(trade("timeless", 1, 1, trade_time_ms=None), trade(None, 1, 1)),
    ]
    assets = [
        ("A", None, "Minor"),
        ("A", "Alpha", None),
        ("A", "Alpha", "Major"),
        ("a", "x", "y"),
    ]
    bars_df = finalize_bars(
        build_trade_bars(filter_timestamped_trades(to_dataframe(spark, TRADE, trades))),
        deduplicate_assets(to_dataframe(spark, ASSET, assets)),
    )
    first_window = (minute(0), minute(1))
    no_metadata = (None, None)
    assert bars_df.columns == BAR.names
    assert_same_rows(
        bars_df,
        [
            (*first_window, "A", 101.0, 4.0, 102.0, 100.0, 2.0, True, "Alpha", "Major"),
            (
                minute(1),
                minute(2),
                "A",
                101.0,
                2.0,
                101.0,
                101.0,
                0.0,
                False,
                "Alpha",
                "Major",
            ),
            (
                *first_window,
                "exact",
                100.75,
                2.0,
                101.5,
                100.0,
                1.5,
                False,
                *no_metadata,
            ),
            (
                *first_window,
                "barely",
                10.075,
                2.0,
                10.15,
                10.0,
                1.5000000000000036,
                True,
                *no_metadata,
            ),
            (*first_window, "zero", 2.5, 2.0, 5.0, 0.0, None, False, *no_metadata),
            (*first_window, "text", 7.0, 4.0, 7.0, 7.0, 0.0, False, *no_metadata),
            (*first_window, "twice", 3.0, 4.0, 3.0, 3.0, 0.0, False, *no_metadata),
            (*first_window, "nan", nan, 2.0, nan, 1.0, nan, True, *no_metadata),
            (*first_window, "blank", None, None, None, None, None, False, *no_metadata),
        ],
    )


def test_reports_each_inconsistency_type(spark):
    rows = [
        make_bar("sound", 0),
        make_bar("off_minute", 0.5),
        make_bar("unusable_price", 0, average_price=nan),
        make_bar("unusable_volume", 0, total_volume=None),
        make_bar("mean_outside_range", 0, average_price=101.0),
        make_bar("wrong_swing", 0, price_swing_pct=None),
        make_bar("wrong_flag", 0, is_anomaly=True),
    ]
    faults_df = find_inconsistent_bars(to_dataframe(spark, BAR, rows)).select(
        "symbol", "fault"
    )
    assert_same_rows(faults_df, [(row["symbol"], row["symbol"]) for row in rows[1:]])


def test_bar_aggregation_shuffles_once_and_prunes_columns(spark, sample_dir, capsys):
    bars.high_price(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 1 and "partial_max" in plan
    assert (
        "ReadSchema: struct<symbol:string,price_text:string,trade_time_ms:bigint>"
        in plan
    )


def test_dashboard_range_filter_is_pushed_down(spark, sample_dir, capsys):
    dashboard.price_series(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(window_start" in plan
        and "LessThanOrEqual(window_start" in plan
    )
    assert "asset_name" not in plan


def test_dashboard_refresh_writes_no_checkpoints(spark, sample_dir):
    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
        names_before = checkpoint_dir.names()
        for plan in (
            dashboard.dashboard_refresh,
            dashboard.alert_feed,
            dashboard.series_sort,
        ):
            assert plan(spark, sample_dir).collect()
    assert checkpoint_dir.names() == names_before


@pytest.mark.parametrize("plan", [dashboard.bar_table_report, dashboard.series_merge])
def test_log_is_scanned_once(spark, sample_dir, capsys, plan):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan(spark, sample_dir).explain("formatted")
    assert capsys.readouterr().out.count(") Scan parquet") == 1
