"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. Under ``bundles/``, each task writes ``.warc.zst`` files of independent
frames followed by a seek table. ``index/`` is a Parquet table that maps each record id to its
bundle, frame and offset within that frame, so fetching a record reads only one frame.

Only bundles referenced by the index belong to the archive. A retried task writes to new file names
and Spark commits the index rows of a single attempt, so executor failures never drop or duplicate
records. Tasks open bundles with ``pyarrow.fs``, which supports mounted paths, HDFS, S3 and GCS.
"""

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tickloom.functions.columns import alias_columns
from tickloom.llm.arrays import chunk_slices
from tickloom.llm.seekable import SeekableReader, SeekableWriter
from tickloom.llm.text import fingerprint, encode_utf8
from tickloom.operators.joins import join_lookup
from tickloom.schemas import BINARY, LONG, STRING, get_column_types, build_schema
from tickloom.session import get_shuffle_partitions
from tickloom.sources.storage import Location, materialize, generate_unique_name

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 1024**3

# Values defined by the WARC 1.1 specification.
_VERSION = "WARC/1.1"
_BLOCK_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

_LOCATION_FIELDS = {"bundle": STRING, "frame": LONG, "offset": LONG, "length": LONG}
_INDEX_SCHEMA = build_schema(
    record_id=STRING, record_type=STRING, page_id=LONG, **_LOCATION_FIELDS
)
_RECORD_SCHEMA = build_schema(
    record_id=STRING,
    record_type=STRING,
    page_id=LONG,
    url=STRING,
    refers_to=STRING,
    payload=BINARY,
)
_INDEX_BATCH_ROWS = 10_000
_READ_BATCH_BYTES = 16 * 1024**2


class WarcArchive:
    """A WARC archive stored in a directory that must be accessible to every executor."""

    def __init__(self, location: Location):
        self._spark = location.spark
        self._bundles = location / "bundles"
        self._index = location / "index"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write a record for each (page_id, url, html) row. Fails if the archive already exists.

        Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest
        id becomes the response record and the rest become revisit records. Null ids sort lowest,
        and the larger record id breaks ties. Exact duplicate rows each get a record with the same
        id and type. Null html becomes an empty payload, a null id or url omits its header, and
        characters that are invalid in a URI are percent-encoded. A record larger than a frame gets
        its own frame. Other columns are ignored, and empty input produces an empty archive.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        self._bundles.make_folder()
        write = partial(
            _write_bundles, self._bundles.qualified(), date, frame_bytes, bundle_bytes
        )
        _build_warc_records(pages, revisit_bytes).mapInArrow(
            write, _INDEX_SCHEMA
        ).write.parquet(self._index.uri)

    def index(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._index.uri)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch the record for each ``record_id`` found in the index, reading only the frames needed."""
        return self._look_up(record_ids.select("record_id"), "record_id").select(
            "record.*"
        )

    def read_pages(self) -> DataFrame:
        """Read page_id, url, record_type, refers_to and the full payload of every stored page.

        A revisit gets the payload of its response, and that response's page_id as ``refers_to``.
        """
        index = self.index()
        is_revisit = F.col("record_type") == "revisit"
        page_columns = ["record.page_id", "record.url", "record.record_type"]
        responses = self._read(
            index.where(~is_revisit).select(*_LOCATION_FIELDS)
        ).select(
            *page_columns, F.lit(None).cast("long").alias("refers_to"), "record.payload"
        )
        revisits = self._read(index.where(is_revisit).select(*_LOCATION_FIELDS)).select(
            *page_columns, F.col("record.refers_to").alias("record_id")
        )
        resolved = self._look_up(materialize(revisits), "page_id").select(
            "page_id",
            "url",
            "record_type",
            *alias_columns(refers_to="record.page_id"),
            "record.payload",
        )
        return responses.unionByName(resolved)

    def _look_up(self, df: DataFrame, salt_column: str) -> DataFrame:
        locations = (
            self.index()
            .join(df.select("record_id").distinct(), "record_id")
            .groupBy("record_id")
            .agg(F.min(F.struct(*_LOCATION_FIELDS)).alias("place"))
            .select("record_id", "place.*")
        )
        return self._read(
            join_lookup(df, locations, ["record_id"], salt_column), salt_column
        )

    def _read(self, locations: DataFrame, *salt_columns: str) -> DataFrame:
        """Add the ``record`` stored at each location. Only locations are shuffled, never payloads."""
        # Use a fixed partition count, because the size of these rows does not reflect the read cost.
        n_partitions = get_shuffle_partitions(self._spark)
        partitioned = locations.repartition(
            n_partitions, "bundle", "frame", *salt_columns
        )
        schema = build_schema(
            **get_column_types(locations.schema), record=_RECORD_SCHEMA
        )
        read = partial(_read_bundles, self._bundles.qualified())
        return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            read, schema
        )


def _build_warc_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    page_id = F.col("page_id").cast("long")
    url = F.make_valid_utf8("url")
    records = (
        pages.select(
            *alias_columns(page_id=page_id, url=url, payload=encode_utf8("html"))
        )
        .withColumn("content", fingerprint(F.col("payload")))
        .withColumn(
            "record_id",
            _name_based_urn(F.to_json(F.struct("page_id", "url", "content"))),
        )
    )
    responses = (
        records.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            *alias_columns(
                response=F.max(F.struct("page_id", "record_id")), copies=F.count("*")
            )
        )
        .where(F.col("copies") > 1)
        .select("content", F.col("response.record_id").alias("response_id"))
    )
    return join_lookup(records, responses, ["content"], "record_id", "left").select(
        "record_id",
        "page_id",
        "url",
        "payload",
        F.nullif("response_id", "record_id").alias("refers_to"),
    )


def _name_based_urn(name: Column) -> Column:
    """Build a version 8 UUID URN from the name's SHA-256, so record ids are stable across reruns."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    records = chain.from_iterable(batch.to_pylist() for batch in batches)

    def write_and_index_records() -> Iterator[tuple]:
        for first_record in records:
            name = f"{generate_unique_name()}.warc.zst"
            with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
                writer = SeekableWriter(file, frame_bytes)
                for record in chain([first_record], records):
                    record_type = "revisit" if record["refers_to"] else "response"
                    data = _format_record(record_type, date, **record)
                    location = name, *writer.add(data), len(data)
                    yield record["record_id"], record_type, record["page_id"], *location
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()

    for rows in batched(write_and_index_records(), _INDEX_BATCH_ROWS):
        yield pa.record_batch(list(zip(*rows)), schema=to_arrow_schema(_INDEX_SCHEMA))


def _read_bundles(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)

    def read_records(locations: list[dict]) -> Iterator[dict]:
        for name, bundle_locations in groupby(locations, lambda loc: loc["bundle"]):
            with fs.open_input_file(f"{path}/{name}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_locations in groupby(
                    bundle_locations, lambda loc: loc["frame"]
                ):
                    frame = reader.frame(frame_index)
                    for location in frame_locations:
                        start = location["offset"]
                        yield _parse_record(frame[start : start + location["length"]])

    for batch in batches:
        for rows in chunk_slices(batch["length"], _READ_BATCH_BYTES):
            records = list(
                read_records(batch[rows].select(list(_LOCATION_FIELDS)).to_pylist())
            )
            yield batch[rows].append_column(
                "record", pa.array(records, to_arrow_type(_RECORD_SCHEMA))
            )


def _format_record(
    record_type: str,
    date: str,
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: str | None,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if refers_to else payload
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, _URI_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": _BLOCK_TYPE,
        "Content-Length": len(block),
    }
    return _format_head(_VERSION, fields) + block + _BLANK_LINE


def _format_head(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(data: bytes) -> dict:
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = body.removesuffix(_BLANK_LINE)
    if version != _VERSION or str(len(block)) != fields.get("Content-Length"):
        raise ValueError("the index does not point at a whole WARC record")
    page_id = fields.get("WARC-Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields.get("WARC-Target-URI"),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": block.partition(_BLANK_LINE)[2],
    }
