"""A lossless, content-addressed web archive that deduplicates payloads.

``payloads`` has one row per SHA-256. ``headers`` has one row per record: its origin and position,
the exact bytes of its WARC and HTTP headers, and its payload hash. Joining the two reconstructs the
records. Payloads are deduplicated map-side before the shuffle, and the join splits skewed hashes.
"""

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    first,
    format_string,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    sha2,
    unhex,
    when,
)

from tallyhouse.llm.frames import to_long_id, map_rows, to_utf8_bytes, scratch_session
from tallyhouse.llm.task_files import create_file, create_folder, open_file
from tallyhouse.llm.warc_format import (
    RECORD_END,
    build_capture_header,
    parse_records,
    sha1_base32,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_HEADERS_SCHEMA = (
    "origin string, position long, header binary, sha256 binary, holds_payload boolean"
)
_PAYLOADS_SCHEMA = "sha256 binary, payload binary"
_PAGE_URN_PREFIX = "<urn:page:"


def _payload_hash() -> Column:
    return unhex(sha2("payload", 256)).alias("sha256")


def _record_id(page_id_col: str) -> Column:
    return concat(
        lit(_PAGE_URN_PREFIX),
        col(page_id_col).cast("string"),
        lit(":"),
        "sha1",
        lit(">"),
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a ``WebArchive.of_pages`` record id; null for any other id."""
    return regexp_extract(record_id, rf"^{_PAGE_URN_PREFIX}(-?\d+):", 1).try_cast(
        "long"
    )


@dataclass(frozen=True)
class WebArchive:
    """A write-once archive stored in a folder. An existing archive is never overwritten."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_pages(
        cls, pages: DataFrame, folder: str, fetched_at: datetime
    ) -> "WebArchive":
        """Archive one record per row of ``page_id``, ``url`` and ``html``, at position ``page_id``.

        Among pages with identical payloads, the lowest id becomes the response record and the rest
        become revisit records. Null HTML is stored as an empty payload, and payloads are never
        truncated. A null URL becomes ``about:blank``. Duplicate rows produce duplicate records, a
        page with a null id is a response, empty input produces an empty archive, and extra columns
        are ignored.
        """
        archive = cls(pages.sparkSession, folder)
        page_payloads = pages.select(
            to_long_id("page_id"), "url", to_utf8_bytes("html").alias("payload")
        )
        digests = _payload_hash(), sha1_base32("payload").alias("sha1")
        with scratch_session(archive.spark) as scratch:
            page_metadata = scratch.materialize(
                page_payloads.select(
                    "page_id", "url", *digests, octet_length("payload").alias("size")
                )
            )
            first_ids = page_metadata.groupBy("sha256").agg(
                F.min("page_id").alias("first_id")
            )
            original_id = when(col("page_id") > col("first_id"), _record_id("first_id"))
            header = build_capture_header(
                coalesce(_record_id("page_id"), format_string("<urn:sha1:%s>", "sha1")),
                col("url"),
                fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
                col("sha1"),
                col("size"),
                original_id,
            )
            headers = lookup_join(page_metadata, first_ids, "sha256").select(
                lit("pages").alias("origin"),
                col("page_id").alias("position"),
                header.alias("header"),
                "sha256",
                original_id.isNull().alias("holds_payload"),
            )
            archive._write(headers, page_payloads)
        return archive

    @classmethod
    def of_files(
        cls, spark: SparkSession, input_path: str, folder: str
    ) -> "WebArchive":
        """Archive all records, of any type, in a folder or glob of ``.warc`` or ``.warc.gz`` files.

        Files are streamed record by record. A malformed record or a digest mismatch fails the job.
        """

        def read_records(paths: Iterator[tuple]) -> Iterator[tuple]:
            for (path,) in paths:
                with io.BufferedReader(open_file(path)) as reader:
                    stream = (
                        gzip.GzipFile(fileobj=reader)
                        if path.endswith(".gz")
                        else reader
                    )
                    for position, record in enumerate(parse_records(stream)):
                        yield path, position, record.header, record.payload

        archive = cls(spark, folder)
        paths = (
            spark.read.format("binaryFile")
            .load(input_path)
            .select("_metadata.file_path")
        )
        schema = "origin string, position long, header binary, payload binary"
        with scratch_session(spark) as scratch:
            records = scratch.materialize(map_rows(paths, read_records, schema))
            holds_payload = lit(True).alias("holds_payload")
            archive._write(
                records.select("*", _payload_hash(), holds_payload).drop("payload"),
                records,
            )
        return archive

    def headers(self) -> DataFrame:
        """Read the headers table (one row per record), for scans that don't need payloads."""
        return self.spark.read.schema(_HEADERS_SCHEMA).parquet(f"{self.folder}/headers")

    def payloads(self) -> DataFrame:
        """Read the payloads table (one row per distinct payload)."""
        return self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            f"{self.folder}/payloads"
        )

    def records(self) -> DataFrame:
        """Return ``origin``, ``position``, the original ``record`` bytes and the ``payload``.

        A page's revisit record is returned with the payload it refers to. Payload hashes are
        verified on read, and a missing or corrupt payload fails the query.
        """
        verified_payloads = self.payloads().filter(_payload_hash() == col("sha256"))
        error_message = concat(
            lit("Payload is missing or damaged: sha256 "), F.hex("sha256")
        )
        joined = lookup_join(self.headers(), verified_payloads, "sha256", how="left")
        joined = joined.withColumn(
            "payload", coalesce("payload", raise_error(error_message))
        )
        body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
        record = concat("header", body, lit(RECORD_END))
        return joined.select("origin", "position", record.alias("record"), "payload")

    def parsed_records(self) -> DataFrame:
        """Parse each reconstructed record and return its WARC header ``fields`` and ``payload``."""

        def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for content, payload in rows:
                (record,) = parse_records(io.BytesIO(content))
                yield record.fields, payload

        records = self.records().select("record", "payload")
        return map_rows(
            records, parse_partition, "fields map<string, string>, payload binary"
        )

    def export(self, folder: str) -> DataFrame:
        """Write the records in order as ``.warc.gz`` files; return each ``path`` and ``n_records``.

        Each record is a separate gzip member, as replay tools expect. The folder must not exist.
        """
        uri = create_folder(self.spark, folder)

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            if (first_row := next(rows, None)) is None:
                return
            path = f"{uri}/part-{TaskContext.get().partitionId():06}.warc.gz"
            count = 0
            with create_file(path) as stream:
                for (record,) in chain([first_row], rows):
                    stream.write(gzip.compress(record, compresslevel=6, mtime=0))
                    count += 1
            yield path, count

        sort_cols = "origin", "position"
        sorted_records = (
            self.records()
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        manifest = map_rows(
            sorted_records.select("record"),
            write_partition,
            "path string, n_records long",
        )
        return materialize(manifest)

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Write deduplicated payloads before headers, so no header references a missing payload."""
        distinct_payloads = payloads.groupBy(_payload_hash()).agg(
            first("payload").alias("payload")
        )
        distinct_payloads.write.parquet(f"{self.folder}/payloads")
        headers.write.parquet(f"{self.folder}/headers")
