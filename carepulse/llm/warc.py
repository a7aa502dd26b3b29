"""Web pages in WARC archives, and one ordered index of all their captures.

Pages are written as WARC 1.1 records of HTTP responses. A page whose payload
another page holds too becomes a revisit record, which names that page instead
of repeating the payload. Reading gives each archive's captures sorted by URL
key and time; such runs are dealt by ranges of the key and merged, which gives
the history of every URL in order.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carepulse.llm.storage import new_location, stored

# An archive is read as one value, so its size bounds what a task holds.
ARCHIVE_BYTES = 48 << 20
# Captures that one task merges.
MERGE_ROWS = 250_000
# Shorter payloads are written again rather than referred to.
REVISIT_BYTES = 1000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

CAPTURES = pa.schema(
    {
        "url_key": pa.string(),
        "captured_us": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "intact": pa.bool_(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, payload_digest, refers_to) of pages whose payload a page with a larger number holds too."""
    sizes = stored(pages.select("page_id", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").alias("size")))
    same = sizes.filter(F.col("size") >= least_bytes)
    latest = same.groupBy("payload_digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    # Both sides are written tables, so Spark can split a payload that very many pages share.
    found = same.join(stored(latest.filter("copies > 1")), ["payload_digest", "size"]).filter("page_id < refers_to")
    # Written too, so that Spark sees its size and seldom has to move the payloads to join it.
    return stored(found.select("page_id", "payload_digest", "refers_to").distinct())


def _headers(**fields: Column) -> Column:
    """Header lines, leaving out fields that are null; line breaks in values are escaped."""
    lines = []
    for name, value in fields.items():
        value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        lines.append(F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit("\r\n")), F.lit("")))
    return F.concat(*lines)


def _record(page_id: Column, refers_to: Column) -> Column:
    """One WARC record; a revisit has the HTTP headers of the page but not its payload."""
    kept = F.when(refers_to.isNull(), F.col("payload")).otherwise("")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(Content_Type=F.lit("text/html; charset=utf-8"), Content_Length=F.octet_length("payload")),
        F.lit("\r\n"),
    )
    utc = F.to_utc_timestamp(F.coalesce("captured_at", F.current_timestamp()), F.current_timezone())
    head = _headers(
        WARC_Type=F.when(refers_to.isNull(), "response").otherwise("revisit"),
        WARC_Record_ID=F.format_string(RECORD_ID.replace("{}", "%s"), F.coalesce(page_id.cast("string"), F.lit(""))),
        WARC_Date=F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.sha1("payload")),
        WARC_Refers_To=F.when(refers_to.isNotNull(), F.format_string(RECORD_ID.replace("{}", "%d"), refers_to)),
        WARC_Profile=F.when(refers_to.isNotNull(), IDENTICAL_PAYLOAD),
        Content_Type=F.lit("application/http;msgtype=response"),
        Content_Length=F.octet_length(http) + F.octet_length(kept),
    )
    return F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), http, kept)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html, captured_at) as WARC files below the new path ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest page_id holds the payload. A null html is an empty payload, a null
    captured_at the time of writing. Pages without a page_id, and repeated
    rows of the largest one, keep their payload.
    """
    pages = pages.select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("payload"))
    rows, size = pages.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("payload") + 600), F.lit(0))).first()
    revisits = _revisits(pages, revisit_bytes)
    placed = pages.withColumn("payload_digest", F.sha1("payload")).join(revisits, ["page_id", "payload_digest"], "left")
    # A record ends with two line breaks, which the text writer puts after each value.
    writer = placed.select(_record(F.col("page_id"), F.col("refers_to")).alias("record")).write.option("lineSep", "\r\n\r\n")
    writer.option("maxRecordsPerFile", max(1, ARCHIVE_BYTES * rows // max(size, 1))).text(folder)


def url_key(url: str | None) -> str:
    """Sort key that keeps the pages of a site together: ``com,example)/path?query``."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL; it still needs a place in the order
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _members(content: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, bytes) of the gzip members of an archive, or of all of it if it isn't compressed."""
    start = 0
    while content[start : start + 2] == b"\x1f\x8b":
        unpack = zlib.decompressobj(31)
        member = unpack.decompress(content[start:] if start else content)
        yield start, member
        start = len(content) - len(unpack.unused_data)
    if not start:
        yield 0, content


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _records(content: bytes) -> Iterator[tuple[int, dict[str, str], memoryview, bool]]:
    """(offset, headers, block, complete) of every record of an archive."""
    for start, member in _members(content):
        at, view = 0, memoryview(member)
        while (end := member.find(b"\r\n\r\n", at)) >= 0:
            fields = _fields(member[at:end])
            until = end + 4 + int(fields.get("content-length") or 0)
            yield start + (0 if start or member is not content else at), fields, view[end + 4 : until], until <= len(member)
            at = until + 4


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix(RECORD_ID.split("{")[0]).rstrip(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _digest(field: str | None) -> str | None:
    """Hexadecimal SHA-1 from a digest header, which may also be written in base 32."""
    value = (field or "").rpartition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower() or None


def _micros(date: str | None) -> int | None:
    try:
        return (datetime.fromisoformat(date or "").astimezone(timezone.utc) - EPOCH) // timedelta(microseconds=1)
    except ValueError:
        return None


def archive_captures(archive: str, content: bytes) -> list[tuple]:
    """Captures of one archive, sorted: a run for the merge. Records of other types are skipped."""
    found = []
    for offset, fields, block, complete in _records(content):
        kind = fields.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        http = bytes(block[: 1 << 16]).partition(b"\r\n\r\n")[0]
        payload, stated = block[len(http) + 4 :], _digest(fields.get("warc-payload-digest"))
        if kind == "response":
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        else:
            length = _fields(http).get("content-length")
            size, digest = int(length) if length else None, stated
        url, number = fields.get("warc-target-uri"), _number(fields.get("warc-record-id"))
        found.append(
            (url_key(url), _micros(fields.get("warc-date")), number, url, kind, size, digest, _number(fields.get("warc-refers-to")),
             complete and stated in (None, digest), archive, offset)
        )
    return sorted(found, key=_order)


def _order(capture: Sequence) -> tuple:
    key, captured, page_id = capture[:3]
    return key, captured is not None, captured or 0, page_id is not None, page_id or 0


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all WARC files in ``folder``, plain or compressed, sorted within each archive."""

    def parse(batches):
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows = archive_captures(archive.as_py(), content.as_py())
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CAPTURES)], schema=CAPTURES)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(parse, from_arrow_schema(CAPTURES))


def merged_order(keys: Sequence, starts: Sequence[int]) -> Iterator[int]:
    """Row numbers of ``keys`` in sorted order, where sorted runs begin at ``starts``.

    A tree keeps the loser of every match between runs, so each row costs one
    comparison per level. Equal keys keep the order of their runs.
    """
    runs, ends = len(starts), [*starts[1:], len(keys)]
    place, losers, winner = list(starts), [-1] * runs, 0

    def beats(a: int, b: int) -> bool:
        if place[a] == ends[a] or place[b] == ends[b]:
            return place[b] == ends[b] and place[a] != ends[a]
        return (keys[place[a]], a) < (keys[place[b]], b)

    for run in range(runs):
        winner, node = run, (run + runs) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for its opponent
                losers[node] = winner
                break
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    for _ in range(len(keys)):
        yield place[winner]
        place[winner] += 1
        node = (winner + runs) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_captures(runs: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page_id, from runs that are sorted already."""

    def merge(batches):
        tables = [pa.Table.from_batches([batch]) for batch in batches if batch.num_rows]
        if not tables:
            return
        table = pa.concat_tables(tables).combine_chunks()
        keys = [_order(row) for row in zip(*(table[name].to_pylist() for name in ("url_key", "captured_us", "page_id")))]
        # A run ends where the order breaks, however the rows have arrived.
        starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
        order = np.fromiter(merged_order(keys, starts), np.int64, len(keys))
        yield from table.take(order).to_batches(max_chunksize=10_000)

    parts = runs.count() // MERGE_ROWS + 1
    ranges = runs.repartitionByRange(parts, "url_key", "captured_us", "page_id")
    return ranges.mapInArrow(merge, from_arrow_schema(CAPTURES))


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the WARC files of ``folder``, in order of URL key, time and page_id.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for
    revisits too. ``intact`` is false for records that are cut short or differ
    from their digest. Without captures the result is empty.
    """
    merged = merge_captures(stored(read_captures(spark, folder)))
    return merged.withColumn("captured_us", F.timestamp_micros("captured_us")).withColumnRenamed("captured_us", "captured_at")


def archived_pages(pages: DataFrame) -> DataFrame:
    """The capture histories of ``pages`` after a trip through new archives in the shared folder."""
    folder = new_location(pages.sparkSession)
    write_archives(pages, folder)
    return capture_histories(pages.sparkSession, folder)
