import gzip
import hashlib
import io
from base64 import b32encode
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import concat, lit

from tallyhouse.llm import queries
from tallyhouse.llm.warc_archive import WebArchive
from tallyhouse.llm.warc_format import CorruptRecordError, parse_records
from tests.llm.corpora import with_conflicting_columns

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
# Synthetic pages; one URL attempts header injection.
PAGES = [
    (5, "http://a.example/", "<p>sämé"),
    (-3, "http://b.example/a b\r\nWARC-Type: forged", "<p>sämé"),
    (9, None, "<p>sämé"),
    (1, "http://c.example/", None),
    (2, "", ""),
    (7, "http://d.example/", "WARC/1.1\r\n\r\n" * 100_000),
    (8, "http://e.example/", "twice"),
    (8, "http://e.example/", "twice"),
    (None, "http://f.example/", "twice"),
]


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )


def test_archived_records_have_expected_metadata(spark, pages, tmp_path, spread_out):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, _, other_html in PAGES
            if (other_html or "") == (html or "") and i is not None
        )
        type_and_ref = (
            ("response", None)
            if page_id in (canonical_id, None)
            else ("revisit", canonical_id)
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    actual = [row[:5] for row in queries.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_export_import_round_trip_is_byte_identical(spark, pages, tmp_path, spread_out):
    def read_warc_bytes(directory):
        return b"".join(
            gzip.decompress(f.read_bytes()) for f in sorted(directory.glob("*.warc.gz"))
        )

    archive = WebArchive.of_pages(pages, str(tmp_path / "archive"), NOON)
    assert archive.payloads().count() == 4
    archive.export(str(tmp_path / "some files"))
    reimported = WebArchive.of_files(
        spark, str(tmp_path / "some files"), str(tmp_path / "again")
    )
    reimported.export(str(tmp_path / "copies"))
    assert read_warc_bytes(tmp_path / "copies") == read_warc_bytes(
        tmp_path / "some files"
    )
    records = list(parse_records(io.BytesIO(read_warc_bytes(tmp_path / "copies"))))
    assert len(records) == len(PAGES)
    assert [r.payload for r in records if r.fields["warc-type"] == "revisit"] == [
        b""
    ] * 3


def test_preserves_imported_headers_verbatim(spark, tmp_path):
    # Synthetic record with unusual header formatting and a binary body.
    record = b"WARC/1.0\r\nwarc-type:  resource \r\nX: \xff\r\n"
    record += b"content-length: 2\r\n\r\n\0\xfe\r\n\r\n"
    (tmp_path / "in.warc").write_bytes(record * 2)
    archive = WebArchive.of_files(
        spark, str(tmp_path / "in.warc"), str(tmp_path / "archive")
    )
    assert [row.record for row in archive.records().collect()] == [record] * 2
    assert archive.payloads().count() == 1


def test_detects_corrupt_payload(spark, pages, tmp_path):
    archive = WebArchive.of_pages(pages, str(tmp_path / "archive"), NOON)
    archive.headers().write.parquet(str(tmp_path / "damaged/headers"))
    # The payloads are deliberately corrupted for the test.
    corrupted_df = archive.payloads().withColumn(
        "payload", concat("payload", lit(b"!"))
    )
    corrupted_df.write.parquet(str(tmp_path / "damaged/payloads"))
    with pytest.raises(Exception, match="missing or damaged"):
        WebArchive(spark, str(tmp_path / "damaged")).records().collect()


# Deliberately corrupted test records.
@pytest.mark.parametrize(
    "record",
    [
        b"HTTP/1.1 200 OK\r\n\r\n",
        b"WARC/1.1\r\n\r\n\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n",
        b"WARC/1.1\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 1\r\n\r\nx\r\n\r\n",
    ],
)
def test_rejects_corrupt_records(record):
    with pytest.raises(CorruptRecordError):
        list(parse_records(io.BytesIO(record)))


def test_handles_empty_input(pages, tmp_path):
    archive = WebArchive.of_pages(pages.limit(0), str(tmp_path / "archive"), NOON)
    assert archive.parsed_records().isEmpty()
    assert archive.export(str(tmp_path / "files")).isEmpty()
