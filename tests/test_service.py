"""End-to-end tests for the bar service and its CLI."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from threading import Event

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    TRADE_FIELD_TYPES,
    START,
    START_MS,
    StreamInputDirectory,
    frame,
    minute,
    schema_text,
    trade,
    make_trade_frame,
    encode_wire_value,
    write_datasets,
)
from tickloom.cli import build_parser, main
from tickloom.plans.dashboard import dashboard_legend_summary
from tickloom.plans.market import category_price_index
from tickloom.schemas import FETCHED_MESSAGE, FRAME
from tickloom.sources.datasets import dataset_uri
from tickloom.streaming.service import BarService, ServiceInputs, ServiceConfig


@pytest.fixture
def data_dir(tmp_path):
    versions = [("spot_trades-value", 1, 7, schema_text(TRADE_FIELD_TYPES))]
    return write_datasets(
        tmp_path / "data", schema_versions=versions, trades=[trade("B", 60, 5)]
    )


@pytest.fixture
def frames(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "frames", FRAME)


@pytest.fixture
def inputs(tmp_path, data_dir, frames):
    assets_path = tmp_path / "assets.csv"
    assets_path.write_text("symbol,asset_name,category\nA,Alpha,Major\n")
    return ServiceInputs(
        dataset_uri(data_dir, "schema_versions"), str(frames.folder), str(assets_path)
    )


@pytest.fixture
def service(spark, home):
    with BarService(spark, ServiceConfig(home.uri)) as service:
        yield service


@pytest.fixture
def command(service):
    return lambda name, *options: main([name, "--home", service.home.uri, *options])


@pytest.fixture
def launch(command, inputs):
    source_args = [
        "--frames",
        inputs.frames,
        "--registry",
        inputs.registry,
        "--assets",
        inputs.assets,
    ]
    return lambda *options: command("start", "--once", *source_args, *options)


def stored(service):
    return service.table.read().select(
        "symbol", "total_volume", "is_anomaly", "asset_name"
    )


def test_restarts_resume_from_checkpoint_until_reset(service, frames, launch, command):
    frames.send(make_trade_frame("A", 0, 100), frame("not json"))
    launch()
    frames.send(make_trade_frame("A", 1, 110))
    launch()
    launch()
    assert_same_rows(stored(service), [("A", 2.0, True, "Alpha")])
    assert (
        len(service.table.folder.loads()) == 2
        and service.quarantine.read().count() == 1
    )

    frames.send(make_trade_frame("A", 2, 120))
    launch("--from-latest")
    assert_same_rows(stored(service), [("A", 1.0, False, "Alpha")])

    command("reset")
    assert service.table.read().isEmpty()
    launch()
    assert_same_rows(stored(service), [("A", 3.0, True, "Alpha")])


def test_maintenance_and_report_commands(
    service, frames, launch, command, data_dir, tmp_path, capsys
):
    frames.send(make_trade_frame("A", 0, 100), make_trade_frame("A", 1, 101))
    launch()
    new_assets_path = tmp_path / "edition.csv"
    new_assets_path.write_text("symbol,asset_name,category\nB,Beta,Minor\n")
    command("backfill", "--trades", dataset_uri(data_dir, "trades"))
    command("reflag", "--threshold", "0.5")
    command("publish-assets", "--file", str(new_assets_path))
    command("reenrich")
    command("compact")
    assert_same_rows(
        stored(service), [("A", 2.0, True, None), ("B", 1.0, False, "Beta")]
    )

    capsys.readouterr()
    command("report")
    assert "100.5000" in capsys.readouterr().out
    for dashboard, point_count in (("overview", 4), ("history", 1)):
        output = str(tmp_path / dashboard)
        command(
            dashboard,
            "--end",
            "2024-01-01T00:01",
            "--lookback",
            "30s",
            "--output",
            output,
        )
        assert_same_rows(
            service.home.spark.read.parquet(output).select("metric"),
            ["B"] * point_count,
        )


def test_service_streams_text_files_and_stops_on_request(service, inputs, tmp_path):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "first.txt").write_text(
        make_trade_frame("A", 0, 100)["frame_text"] + "\n"
    )
    other_service = BarService(service.home.spark.newSession(), service.settings)
    with ThreadPoolExecutor(1) as pool:
        text_inputs = replace(inputs, frames=str(input_dir), frame_format="text")
        future = pool.submit(other_service.serve, text_inputs)
        deadline = time.monotonic() + 120
        while not (
            service.table.folder.loads() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        service.stop_everywhere()
        future.result()
    assert_same_rows(stored(service), [("A", 1.0, False, "Alpha")])


def test_bars_aggregate_across_compatible_schema_versions(
    service, frames, launch, command, tmp_path
):
    registry_args = ["--registry", str(tmp_path / "registry")]
    schema_path = tmp_path / "trade.avsc"
    for _ in range(2):
        command("register-schema", *registry_args)
    frames.send(make_trade_frame("A", 0, 100))
    launch(*registry_args)

    schema_path.write_text(schema_text({"venue": "string"} | TRADE_FIELD_TYPES))
    with pytest.raises(ValueError):
        command("register-schema", *registry_args, "--file", str(schema_path))
    schema_path.write_text(
        schema_text({"venue": "string"} | TRADE_FIELD_TYPES, venue="main")
    )
    command("register-schema", *registry_args, "--file", str(schema_path))
    frames.send(make_trade_frame("A", 1, 110))
    command("reset")
    launch(*registry_args)

    versions_df = service.home.spark.read.parquet(registry_args[1]).select(
        "version_no", "schema_id"
    )
    assert_same_rows(versions_df, [(1, 1), (2, 2)])
    assert_same_rows(stored(service), [("A", 2.0, True, "Alpha")])


def test_restart_ingests_file_older_than_all_processed_files(service, frames, launch):
    frames.send(make_trade_frame("A", 0, 100))
    launch()
    frames.send(make_trade_frame("A", 1, 100), age=timedelta(days=800))
    launch()
    assert_same_rows(stored(service), [("A", 2.0, False, "Alpha")])


def test_initial_backlog_produces_all_bars_regardless_of_batch_size(
    spark, home, frames, inputs
):
    for i in range(4):
        frames.send(make_trade_frame("A", 600 * i, 100), age=timedelta(minutes=i))
    config = ServiceConfig(home.uri, batch_interval=timedelta(0), batch_bytes=1)
    with BarService(spark, config) as service:
        for query in service.start(inputs):
            query.processAllAvailable()
        assert (
            len(service.topic.log.folder.loads()) == service.table.read().count() == 4
        )


def test_stop_during_backlog_writes_no_partial_bars(service, frames, inputs):
    frames.send(make_trade_frame("A", 0, 100))
    stop_event = Event()
    stop_event.set()
    service.serve(inputs, stop_event)
    assert service.table.read().isEmpty()
    service.catch_up(inputs)
    assert_same_rows(stored(service), [("A", 1.0, False, "Alpha")])


def test_text_frames_get_unique_offsets_in_line_order(service, inputs, tmp_path):
    input_dir, prices = tmp_path / "lines", []
    input_dir.mkdir()
    for name, file_prices in (("first", [101, 101, 101, 102]), ("second", [103, 101])):
        lines = [make_trade_frame("A", 0, price)["frame_text"] for price in file_prices]
        (input_dir / name).write_text("\n".join([*lines, "not json"]))
        service.catch_up(replace(inputs, frames=str(input_dir), frame_format="text"))
        prices += file_prices
    messages = service.topic.read().orderBy("log_offset").collect()
    quarantined_ids = {row.frame_id for row in service.quarantine.read().collect()}
    assert len((quarantined_ids | {row.log_offset for row in messages}) - {None}) == 8
    for price, row in zip(prices, messages, strict=True):
        assert str(price).encode() in row.message_value


def test_standalone_aggregator_consumes_captured_topic(
    spark, service, inputs, tmp_path
):
    def make_fetched_message(offset: int, price: str) -> tuple:
        value = encode_wire_value(7, ("", 0, "A", price, "1", START_MS))
        return offset, "spot_trades", 0, START, b"A", value

    capture = StreamInputDirectory(spark, tmp_path / "capture", FETCHED_MESSAGE)
    for records in (
        [make_fetched_message(1, "100")] * 2,
        [make_fetched_message(1, "100"), make_fetched_message(9, "110")],
    ):
        capture.send(*records)
        service.catch_up(replace(inputs, frames=None, captured=str(capture.folder)))
    assert_same_rows(stored(service), [("A", 2.0, True, "Alpha")])
    assert "topics" not in service.home.names()


def test_current_bar_plans_read_from_service_table(spark, service, frames, launch):
    frames.send(make_trade_frame("A", 0, 100), make_trade_frame("A", 60, 110))
    launch()
    legends_df = dashboard_legend_summary(spark, service.home.uri, end=minute(5))
    assert_same_rows(legends_df, [("A", 110.0, 110.0, 100.0, 2.0, 0.0)])
    index_df = category_price_index(spark, service.home.uri)
    assert_same_rows(index_df, [("Major", minute(1), 1, 1, 0, 1.1, 110.0)])


def test_start_requires_registered_schema(launch):
    with pytest.raises(LookupError):
        launch("--topic", "unregistered")


def test_cli_runs_plan_by_name(spark, data_dir, tmp_path):
    main(
        [
            "run",
            "high_price",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), [(minute(1), "B", 5.0)]
    )


def test_cli_parses_options_by_parameter_type():
    parse = build_parser().parse_args
    options = parse(
        "history --home h --lateness none --lookback 2h --end 2024-01-01".split()
    )
    assert options.lateness is None
    assert (options.lookback, options.end) == (timedelta(hours=2), minute(0))
    with pytest.raises(SystemExit):
        parse("history --home h --lookback soon".split())
