"""WARC archives without repeated payloads.

Pages are written as gzip-compressed WARC files.  To deduplicate an archive,
the headers are shuffled by payload digest: of equal payloads the record with
the smallest id stays a response, and the others become revisit records that
refer to it.  The records are then joined to these findings and written anew
with fresh headers.
Files are written by Spark's text writer, so any store that Spark reaches will do.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.llm.rows import table
from visionframe.session import fresh_work_dir, ship_package

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000
BATCH_BYTES = 8 << 20


def warc_record(page_id: Column, url: Column, payload: Column, digest: Column, refers_to: Column) -> Column:
    """One record as text: a response, or a revisit without payload where ``refers_to`` is set."""
    revisit = refers_to.isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(LINE * 2),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *fields), F.lit(LINE * 2), block)


def write_archive(records: DataFrame, folder: str) -> None:
    """Write ``records`` (page_id, url, payload, digest, refers_to) as ``.txt.gz`` files of WARC records."""
    told = records.select(warc_record(*[F.col(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]).alias("value"))
    writer = told.write.option("lineSep", LINE * 2).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("compression", "gzip").text(folder)


def _records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and payload of every record of an open WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``digest``,
    ``payload_bytes`` and ``payload`` (null unless asked for).

    Digest and length are those of the payload as read; revisits have the digest of their header.
    """
    ship_package(spark)

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for content in batch["content"]:
                for fields, payload in _records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    kind = fields["warc-type"]
                    digest = hashlib.sha256(payload).hexdigest()
                    if kind == "revisit":
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    rows.append(
                        (page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind,
                         page(fields.get("warc-refers-to")), digest, len(payload), payload.decode() if payloads else None)
                    )
                    size += len(payload) + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload string"
    )


def deduplicate_archive(spark: SparkSession, source: str, target: str, min_bytes: int = 100) -> None:
    """Write the archive in ``source`` to ``target`` with revisit records for repeated payloads.

    Payloads under ``min_bytes`` stay responses.  Records that share the
    smallest id of their payload are all responses; a record without an id is
    a revisit of one that has an id.
    """
    headers = read_archive(spark, source, payloads=False).where(F.col("payload_bytes") >= min_bytes)
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    records = read_archive(spark, source).join(firsts.select("digest", "first"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    write_archive(records.withColumn("refers_to", refers_to), target)


def run_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, deduplicate the archive and report every record as it is read back."""
    folder = fresh_work_dir(spark, "archives")
    payload = F.coalesce("html", F.lit(""))
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.lit(None).cast("long").alias("refers_to")
    )
    write_archive(pages, f"{folder}/crawled")
    deduplicate_archive(spark, f"{folder}/crawled", f"{folder}/deduplicated")
    records = read_archive(spark, f"{folder}/deduplicated", payloads=False)
    responses = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "digest").agg(
        F.max("payload_bytes").alias("full_bytes")
    )
    return records.join(responses, ["refers_to", "digest"], "left").select(
        "page_id",
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
