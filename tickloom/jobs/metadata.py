"""Publish a new version of the asset metadata."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.operators.assets import (
    find_invalid_lines,
    parse_asset_lines,
    deduplicate_assets,
)
from tickloom.sources.metadata import SharedMetadata
from tickloom.sources.storage import Location
from tickloom.sources.tables import KeyedTable

_log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """The published assets, each with its source file ``row_count``, and the invalid lines."""

    assets: DataFrame
    problems: DataFrame


def publish_metadata(
    lines: DataFrame, store: SharedMetadata, report_dir: Location
) -> PublishResult:
    """Parse asset lines, deduplicate by symbol and overwrite the shared metadata.

    Lines with a missing or duplicate symbol are reported in a table at ``report_dir``.
    """
    parsed = parse_asset_lines(lines)
    invalid_lines = find_invalid_lines(parsed)
    report_table = KeyedTable(report_dir, invalid_lines.schema, ["line_no"]).create()
    report_table.replace(invalid_lines)
    assets = deduplicate_assets(parsed)
    store.publish(assets)
    _log.info("metadata published; lines to fix are listed in %s", report_dir)
    return PublishResult(assets, report_table.read())
