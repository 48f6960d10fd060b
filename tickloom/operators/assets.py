"""Parsing, deduplication and validation of the manually maintained asset metadata file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once, alias_columns
from tickloom.schemas import ASSET

_HEADER = ",".join(ASSET.names)


def parse_asset_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into the three string fields, skipping blank lines and repeated headers.

    Empty and missing fields become null, extra fields are ignored, and whitespace is preserved.
    """
    text = F.col("line_text")
    fields = F.from_csv(text, F.lit(ASSET.simpleString()), {"escape": '"'})
    return (
        lines.filter((F.trim(text) != "") & (text != _HEADER))
        .select("*", evaluate_once(fields=fields))
        .select(*lines.columns, "fields.*")
    )


def deduplicate_assets(assets: DataFrame) -> DataFrame:
    """Deduplicate by symbol to prevent join fan-out; ``row_count`` is the input rows per symbol.

    Conflicts are resolved by keeping the first row ordered by name, then category, with nulls
    last, so the result does not depend on row order in the file.
    """
    sort_key = F.struct(
        F.isnull("asset_name"), "asset_name", F.isnull("category"), "category"
    )
    return (
        assets.filter(F.isnotnull("symbol"))
        .groupBy("symbol")
        .agg(*alias_columns(least=F.min(sort_key), row_count=F.count("*")))
        .select("symbol", "least.asset_name", "least.category", "row_count")
    )


def find_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Report every ``no_symbol`` line and the first line of each ``repeated_symbol``."""
    is_symbol_null = F.isnull("symbol")
    problem = (
        F.when(is_symbol_null, "no_symbol")
        .otherwise("repeated_symbol")
        .alias("problem")
    )
    return (
        parsed_lines.groupBy(
            "symbol", F.when(is_symbol_null, F.col("line_no")).alias("own_line")
        )
        .agg(
            *alias_columns(
                first=F.min(F.struct("line_no", "line_text")), line_count=F.count("*")
            )
        )
        .filter(is_symbol_null | (F.col("line_count") > 1))
        .select("first.*", problem, "symbol", "line_count")
    )


def diff_asset_versions(
    old_assets: DataFrame, new_assets: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the symbols added, removed or changed between two versions, with their bar counts."""
    before = deduplicate_assets(old_assets).toDF(
        "symbol", "old_name", "old_category", "old_rows"
    )
    after = deduplicate_assets(new_assets).toDF(
        "symbol", "new_name", "new_category", "new_rows"
    )
    is_unchanged = F.equal_null("old_name", "new_name") & F.equal_null(
        "old_category", "new_category"
    )
    change_type = (
        F.when(F.isnull("old_rows"), "added")
        .when(F.isnull("new_rows"), "removed")
        .when(~is_unchanged, "changed")
    )
    return (
        before.join(after, "symbol", "full")
        .withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .join(bars.groupBy("symbol").count(), "symbol", "left")
        .select(
            "symbol",
            "change",
            "old_name",
            "old_category",
            "new_name",
            "new_category",
            F.zeroifnull("count").alias("stored_bars"),
        )
    )


def check_asset_coverage(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Report whether each symbol has trades and exactly one asset row.

    For unlisted symbols, suggest a listed one that matches ignoring case and surrounding spaces.
    """
    trade_counts, asset_counts = (
        df.filter(F.isnotnull("symbol")).groupBy("symbol").agg(F.count("*").alias(name))
        for df, name in ((trades, "trade_count"), (assets, "asset_rows"))
    )
    normalized_symbol = F.upper(F.trim("symbol")).alias("plain")
    symbol_lookup = asset_counts.groupBy(normalized_symbol).agg(
        F.min("symbol").alias("spelling")
    )
    status = (
        F.when(F.col("asset_rows") == 0, "unlisted")
        .when(F.col("asset_rows") > 1, "repeated")
        .when(F.col("trade_count") == 0, "untraded")
        .otherwise("ok")
    )
    suggestion = F.when(F.col("asset_rows") == 0, F.col("spelling"))
    return (
        trade_counts.join(asset_counts, "symbol", "full")
        .fillna(0)
        .select("*", normalized_symbol)
        .join(symbol_lookup, "plain", "left")
        .select(
            "symbol",
            "trade_count",
            "asset_rows",
            *alias_columns(status=status, suggested_symbol=suggestion),
        )
    )
