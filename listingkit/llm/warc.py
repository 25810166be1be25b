"""Web archives: writing captures as WARC records and assembling them again.

A capture is a transaction of three records: the request, the response (or a
revisit, if an equal payload is archived already) and metadata.  Request and
metadata name the response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.llm.common import stored
from listingkit.session import ship_package

#: Equal payloads of at least this many bytes are archived once.
LEAST_REVISIT_BYTES = 1000
#: Files are read whole, so they hold at most this many captures.
CAPTURES_PER_FILE = 500

CRLF = "\r\n"
CONTENT_LENGTH = re.compile(rb"(?i)\r\ncontent-length: *(\d+)")


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to ``page_id, url, html``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest page_id is archived; ``refers_to`` is its id on the others.  Rows
    repeated under that page_id, and rows without a page_id, are archived too.
    NULL html counts as an empty payload.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = stored(pages.select("page_id", F.sha1(body).alias("digest"), F.length(body).alias("n_bytes")), "payload-digests")
    shared = digests.where(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("archived"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that Spark knows its size: the pages themselves move only if
    # there are too many revisits to broadcast.
    revisits = stored(digests.join(shared, "digest").where("page_id < archived").select("page_id", "digest", "archived").distinct(), "revisits")
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(body).alias("digest")).join(
        revisits, ["page_id", "digest"], "left").withColumnRenamed("archived", "refers_to")


def _record(kind: str | Column, record_id: Column, url: Column, block: Column, content_type: Column | str, *extra: Column) -> Column:
    """A whole record but for the blank lines that end it."""
    text = lambda x: F.lit(x) if isinstance(x, str) else x
    head = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), text(kind)), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"), F.concat(F.lit("WARC-Target-URI: "), url), *extra,
        F.concat(F.lit("Content-Type: "), text(content_type)), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(head, F.lit(CRLF * 2), block)


def write_warc(pages: DataFrame, path: str) -> None:
    """Archive ``page_id, url, html, digest, refers_to`` as gzipped WARC files.

    Spark's text writer puts the two blank lines that end a record between
    records, and commits each file only once its task has succeeded.  A NULL
    url is archived as ``about:blank``; line breaks in a url are dropped.
    """
    url = F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("about:blank"))
    name = lambda: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    ready = pages.select("*", url.alias("target"), name().alias("response_id"), name().alias("request_id"), name().alias("metadata_id"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), F.col("response_id"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.upper(F.col("digest")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html"), F.lit(CRLF * 2), F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(""))
    profile = F.when(F.col("refers_to").isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    fields = F.concat_ws(CRLF, F.concat(F.lit("page_id: "), F.col("page_id")), F.concat(F.lit("refers_to: "), F.col("refers_to")))
    records = F.array(
        _record("request", F.col("request_id"), F.col("target"), F.concat(F.lit("GET "), F.col("target"), F.lit(f" HTTP/1.1{CRLF * 2}")),
                "application/http; msgtype=request", concurrent),
        _record(F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"), F.col("response_id"), F.col("target"), http,
                "application/http; msgtype=response", digest, profile),
        _record("metadata", F.col("metadata_id"), F.col("target"), fields, "application/warc-fields", concurrent))
    ready.select(F.explode(records).alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path)


RECORDS = ("record_id string, concurrent_to string, type string, url string, content_type string, "
           "payload_digest string, payload_bytes long, payload binary")


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of ``RECORDS``.

    Blocks are cut out by their stated length, whatever they contain.  The
    payload of an HTTP message is what follows its headers.
    """
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        block = data[end + 4:end + 4 + length]
        at = end + 4 + length
        kind = fields.get("content-type", "")
        http, _, payload = block.partition(b"\r\n\r\n") if kind.startswith("application/http") else (b"", b"", block)
        digest, n_bytes = sha1(payload).hexdigest(), len(payload)
        if fields["warc-type"] == "revisit":
            digest = fields["warc-payload-digest"].rpartition(":")[2].lower()
            n_bytes = int(CONTENT_LENGTH.search(http)[1])
        yield (fields["warc-record-id"], fields.get("warc-concurrent-to"), fields["warc-type"], fields.get("warc-target-uri"), kind,
               digest, n_bytes, payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path`` (see ``RECORDS``).

    ``payload_digest`` is the SHA-1 of the payload in hex.  A revisit holds no
    payload; its digest and length are those that its headers state.
    """
    ship_package(spark)
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch["content"]:
                data = content.as_py()
                columns = list(zip(*parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data)))
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(work, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the structs ``response``, ``request`` and ``metadata``.

    Requests and metadata find their response through ``concurrent_to``.  A
    capture without one of them has NULL there; a record that names no
    archived response is left out.  Fields that are not used later are not
    read into the joins.
    """
    columns = records.columns
    named = lambda name: [F.col(c).alias(f"{name}_{c}") for c in columns]
    joined = records.where("type in ('response', 'revisit')").select(named("response"))
    for name in ("request", "metadata"):
        side = records.where(F.col("type") == name).select(named(name))
        joined = joined.join(side, F.col("response_record_id") == F.col(f"{name}_concurrent_to"), "left")
    part = lambda name: F.struct(*[F.col(f"{name}_{c}").alias(c) for c in columns])
    there = lambda name: F.when(F.col(f"{name}_record_id").isNotNull(), part(name))
    return joined.select(part("response").alias("response"), there("request").alias("request"), there("metadata").alias("metadata"))
