"""Asset metadata as CSV: the manually maintained source file and the shared copy that jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.schemas import ASSET
from tickloom.sources.loads import LoadFolder
from tickloom.sources.storage import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_asset_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Read an asset CSV with a header row as three string columns.

    An unquoted empty field is read as null, and a quoted one as an empty string.
    """
    # Spark reads every field that equals nullValue as null, so it must not be the empty string.
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}
    return spark.read.schema(ASSET).options(**options).csv(uri)


def read_file_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read a text file with line numbers, which are unique but exact only in the first split."""
    line_number = F.monotonically_increasing_id() + 1
    return spark.read.text(uri).select(
        *alias_columns(line_no=line_number, line_text="value")
    )


class SharedMetadata:
    """The published copy of the asset metadata.

    Publishing atomically replaces the previous version, so a job that starts concurrently never
    sees missing or partial data, and a running job keeps the version it started with.
    """

    def __init__(self, location: Location):
        self._editions = LoadFolder(location)

    def exists(self) -> bool:
        return bool(self._editions.loads())

    def publish(self, assets: DataFrame) -> None:
        writer = assets.select(*ASSET.names).write.options(**_CSV_OPTIONS)
        self._editions.replace(lambda staging_dir: writer.csv(staging_dir.uri))

    def read(self) -> DataFrame:
        location = self._editions.location
        versions = self._editions.live()
        if not versions:
            raise FileNotFoundError(f"no metadata has been published at {location}")
        return read_asset_csv(location.spark, self._editions.uri_of(versions[-1]))
