import gzip
import random

import pyarrow as pa
import pytest

from nearkin.llm import dataflow, warc
from nearkin.llm.warc_members import WarcReader, build_gzip_member
from tests.frames import table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(record_id, block, compression_level=5):
    return build_gzip_member(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"},
        block,
        compression_level,
    )


def read_in_ranges(data, size):
    starts = range(0, len(data), size)
    return [
        r.payload
        for start in starts
        for r in WarcReader(pa.BufferReader(data), "test").records(start, start + size)
    ]


def read_pages_by_id(spark, path, split_bytes=None):
    records = warc.read_records(spark, str(path), split_bytes).where(
        "record_type != 'warcinfo'"
    )
    pages = warc.resolve_revisits(
        records.selectExpr("*", "bigint(headers['page-id']) AS id"), ["id", "payload"]
    )
    return collect_by_id(
        pages.selectExpr(
            "id", "record_type", "original.id AS source", "original.payload", "url"
        )
    )


@pytest.mark.parametrize("size", [1, 2, 37, 1000, 1 << 20])
def test_reads_each_record_once_despite_embedded_magic_bytes_and_nested_archives(size):
    # Synthetic false record boundaries: uncompressed blocks containing gzip magic bytes, a gzip file and a full archive.
    nested_archive = make_resource_record(90, b"inner one") + make_resource_record(
        91, b"inner two"
    )
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"not a record"),
        nested_archive,
        b"WARC/1.1\r\n\r\n",
        nested_archive,
    ]
    assert (
        read_in_ranges(
            b"".join(
                make_resource_record(i, block, 0) for i, block in enumerate(blocks)
            ),
            size,
        )
        == blocks
    )


def test_reads_record_spanning_multiple_ranges_and_buffers():
    rng = random.Random(1)
    nested_archive = b"".join(
        make_resource_record(i, rng.randbytes(3000)) for i in range(400)
    )
    blocks = [b"first", nested_archive, *(rng.randbytes(5000) for _ in range(40))]
    assert (
        read_in_ranges(
            b"".join(
                make_resource_record(i, block, 0) for i, block in enumerate(blocks)
            ),
            100_000,
        )
        == blocks
    )


@pytest.mark.parametrize("size", [50, 1 << 20])
@pytest.mark.parametrize("damage", ["cut", "flip", "prefix"])
def test_raises_on_corrupt_archive(size, damage):
    data = b"".join(make_resource_record(i, prose(i, 50).encode()) for i in range(5))
    # Intentionally corrupted input.
    corrupted = {
        "cut": data[:-9],
        "flip": data[:400] + bytes([data[400] ^ 255]) + data[401:],
        "prefix": b"junk" + data,
    }
    with pytest.raises(OSError, match="damaged"):
        read_in_ranges(corrupted[damage], size)


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [(None, dataflow.BROADCAST_BYTES), (333, 0)]
)
def test_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(dataflow, "BROADCAST_BYTES", broadcast_bytes)
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(1, 300_000),
        *["é" * 500] * 30,
        *["y" * 999] * 3,
    ]
    output_dir = tmp_path / "a folder%20"
    pages = table(
        spark,
        [(i, f"https://example.org/{i}", html) for i, html in enumerate(htmls)],
        PAGE_SCHEMA,
    )
    warc.write_pages(pages, str(output_dir), file_bytes=2000)

    last_duplicate_id = len(htmls) - 4
    expected = {}
    for i, html in enumerate(htmls):
        source_id = last_duplicate_id if html == "é" * 500 else i
        record_type = "response" if source_id == i else "revisit"
        expected[i] = (
            i,
            record_type,
            source_id,
            (html or "").encode(),
            f"https://example.org/{i}",
        )
    assert read_pages_by_id(spark, output_dir, split_bytes) == expected

    files = sorted(output_dir.glob("[!._]*"))
    assert all(file.name.endswith(".warc.gz") for file in files)
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert (
        decompressed.count(b"WARC-Type: warcinfo") == len(files) > 8
        and decompressed.count("é".encode() * 500) == 1
    )
    with pytest.raises(FileExistsError):
        warc.write_pages(pages, str(output_dir))


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "http://a/ä b\r\nX: y", "b"),
        (2, "http://a/", "a"),
        (3, "u", "c"),
        (3, "u", "c"),
    ]
    pages = with_clashing_columns(table(spark, [*rows, (None, "u", "d")], PAGE_SCHEMA))
    warc.write_pages(pages, str(tmp_path / "odd"))
    assert sorted(read_pages_by_id(spark, tmp_path / "odd").values()) == [
        (1, "response", 1, b"", "about:blank"),
        (2, "response", 2, b"b", "http://a/%C3%A4%20b%0D%0AX:%20y"),
        (3, "response", 3, b"c", "u"),
    ]
    warc.write_pages(pages.limit(0), str(tmp_path / "empty"))
    assert read_pages_by_id(spark, tmp_path / "empty") == {}
