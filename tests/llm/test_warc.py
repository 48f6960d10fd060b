import io
import re
from random import Random

import pytest
import zstandard

from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, table
from tickloom.llm.seekable import SeekableReader, SeekableWriter
from tickloom.llm.warc import WarcArchive
from tickloom.sources.storage import Location

PAGE_SCHEMA = "page_id long, url string, html string"
URL = "https://example.org/"


def build_bundle(
    records: list[bytes], frame_bytes: int
) -> tuple[bytes, list[tuple[int, int]]]:
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes)
    positions = [writer.add(record) for record in records]
    writer.finish()
    return buffer.getvalue(), positions


def decompress(data: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )


def test_packed_frames_support_random_and_sequential_reads():
    records = [b"a" * 4, b"b" * 6, b"c", b"d" * 50, b"e"]
    data, positions = build_bundle(records, frame_bytes=10)
    assert positions == [(0, 0), (0, 4), (1, 0), (2, 0), (3, 0)]
    assert SeekableReader(io.BytesIO(data)).frame(2) == b"d" * 50
    assert decompress(data) == b"".join(records)
    assert data.endswith(bytes.fromhex("04000000 80 b1ea928f"))


def test_detects_corruption_and_truncation():
    data, _ = build_bundle([Random(0).randbytes(100)], frame_bytes=10)
    # Deliberately corrupt the input: flip one bit, then truncate the file.
    with pytest.raises(ValueError, match="damaged"):
        SeekableReader(io.BytesIO(data[:50] + bytes([data[50] ^ 1]) + data[51:])).frame(
            0
        )
    for truncated in (data[:-1], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_pages_round_trip_through_archive(spark, tmp_path, either_size):
    rng = Random(1)
    dedup_html = "é" * 500
    below_threshold_html = "x" * 999
    long_html = generate_text(rng, 200_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    other_pages = [(page_id, URL, generate_text(rng, 50)) for page_id in range(20, 60)]
    cases = [
        ((1, URL, dedup_html), URL, "revisit", 3),
        ((1, URL, dedup_html), URL, "revisit", 3),
        ((None, None, dedup_html), None, "revisit", 3),
        ((3, URL, dedup_html), URL, "response", None),
        ((3, URL, dedup_html), URL, "response", None),
        ((4, "", below_threshold_html), "", "response", None),
        ((5, URL, below_threshold_html), URL, "response", None),
        ((6, f"{URL}a b\r\né", None), f"{URL}a%20b%0D%0A%C3%A9", "response", None),
        ((0, URL, ""), URL, "response", None),
        ((-8, URL, long_html), URL, "response", None),
        ((9, URL, warc_like_html), URL, "response", None),
        *((page, URL, "response", None) for page in other_pages),
    ]
    archive = WarcArchive(Location(spark, str(tmp_path / "web archive")))
    pages_df = table(spark, PAGE_SCHEMA, [page for page, *_ in cases])
    archive.write(pages_df, frame_bytes=3000, bundle_bytes=2000)
    expected = [
        (page_id, *rest, (html or "").encode()) for (page_id, _, html), *rest in cases
    ]
    assert_same_rows(archive.read_pages(), expected)

    bundles = list((tmp_path / "web archive" / "bundles").iterdir())
    decompressed = b"".join(decompress(bundle.read_bytes()) for bundle in bundles)
    assert len(bundles) > 3 and decompressed.count(dedup_html.encode()) == 2
    assert len(re.findall(rb"WARC/1.1\r\nWARC-Type: re", decompressed)) == len(cases)

    fetched = archive.fetch(archive.index().filter("page_id = 9")).collect()
    assert [(row.page_id, row.payload) for row in fetched] == [
        (9, warc_like_html.encode())
    ]


def test_empty_input_writes_empty_archive(spark, home):
    archive = WarcArchive(home)
    archive.write(table(spark, PAGE_SCHEMA, []))
    assert archive.read_pages().isEmpty()
