"""WARC archives of web pages: writing with revisit records, and verified parallel reading.

Archives are read in byte ranges by many tasks.  A range may begin anywhere,
and the bytes that begin a record may also stand inside a payload, so no task
can tell by itself which records are real.  Each task therefore follows every
candidate in its range to the first successor beyond it.  Pointer jumping over
these links, from the start of each file, finds where the real chain enters
each range, and only the records on the chain are read.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketflow.llm.storage import Workspace, small_side

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RANGE_BYTES = 8 << 20
HEADER_BYTES = 64 << 10  # read at first; longer headers take further reads
RECORD_PREFIX = "urn:page:"


@F.pandas_udf(StringType())
def _base32(hexes: pd.Series) -> pd.Series:
    return hexes.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def _field(name: str, value: Column) -> Column:
    """A header line; nothing for a null value."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_warc(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record for each page to archives below ``path``.

    The payload is the page's HTML in UTF-8; null counts as empty.  Of pages
    with equal payloads the one with the smallest id is a ``response``, the
    others are ``revisit`` records that refer to it.  Ids must not be null;
    repeated rows give a record each.  A null URL is left out.  Other columns
    are not read.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1(F.col("payload").cast("binary")))
    repeated = rows.groupBy("sha1").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = Workspace(pages.sparkSession).store(
        rows.select("id", "sha1").distinct().join(repeated, "sha1").where("id <> first").select("id", "sha1", "first"),
        "revisits",
    )
    rows = rows.join(small_side(revisits), ["id", "sha1"], "left")
    again = F.col("first").isNotNull()
    block = F.when(again, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("payload")))
    header = F.concat(
        F.lit(MAGIC),
        _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_PREFIX}"), F.col("id"), F.lit(">"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("sha1")))),
        _field("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_PREFIX}"), F.col("first"), F.lit(">"))),
        _field("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("X-Payload-Length", F.octet_length("payload")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    # The two line ends that close a record are the writer's line separator.
    rows.select(F.concat(header, block).alias("value")).write.option("lineSep", END).text(path)


def _open(path: str):
    """A file of any store that Arrow knows, by the name that Spark gives it."""
    url = urlsplit(path)
    if url.scheme in ("", "file"):
        return pafs.LocalFileSystem().open_input_file(unquote(url.path))
    scheme = {"s3a": "s3", "s3n": "s3"}.get(url.scheme, url.scheme)
    fs, name = pafs.FileSystem.from_uri(path.replace(url.scheme, scheme, 1))
    return fs.open_input_file(name)


def _header(file, offset: int, size: int) -> tuple[dict[str, str], int, int] | None:
    """Fields, start of the block and start of the next record, if a whole record begins at ``offset``."""
    if offset >= size:
        return None
    magic, end = MAGIC.encode(), END.encode()
    head = file.read_at(min(HEADER_BYTES, size - offset), offset)
    if not head.startswith(magic):
        return None
    stop = head.find(end)
    while stop < 0:  # a header may have any length, but no other record begins inside
        if offset + len(head) >= size or b"\r\n" + magic in head:
            return None
        seen = len(head)
        head += file.read_at(min(seen, size - offset - seen), offset + seen)
        stop = head.find(end, seen - len(end) + 1)
    lines = head[:stop].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    block = offset + stop + len(END)
    after = block + int(length) + len(END)
    return (fields, block, after) if after <= size else None


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each candidate record of a range, where its chain first leaves the range."""
    magic = MAGIC.encode()
    for ranges in batches:
        for path, size, start, end in ranges[["path", "size", "start", "end"]].itertuples(index=False):
            with _open(path) as file:
                data = file.read_at(min(end + len(magic) - 1, size) - start, start)
                starts, at = [], data.find(magic)
                while at >= 0:
                    starts.append(start + at)
                    at = data.find(magic, at + 1)
                leaves: dict[int, int] = {}
                for offset in reversed(starts):
                    record = _header(file, offset, size)
                    if record:
                        leaves[offset] = leaves.get(record[2], record[2] if record[2] >= end else -1)
            found = [(path, a, b) for a, b in leaves.items() if b >= 0]
            yield pd.DataFrame(found, columns=["path", "offset", "next"]).astype({"offset": "int64", "next": "int64"})


def _records(keep_payload: bool):
    def walk(path: str, size: int, offset: int, end: int) -> Iterator[dict]:
        with _open(path) as file:
            while offset < end and (record := _header(file, offset, size)):
                fields, start, after = record
                payload = file.read_at(after - len(END) - start, start)
                if fields.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(END.encode())[2]
                yield {"path": path, "offset": offset} | _values(fields, payload, keep_payload)
                offset = after

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chain in zip(*(batch[c].to_pylist() for c in ("path", "size", "offset", "end"))):
                rows, held = [], 0
                for row in walk(*chain):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if held > RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return read


def _values(fields: dict[str, str], payload: bytes, keep: bool) -> dict:
    revisit = fields.get("warc-type") == "revisit"
    if revisit:  # the payload is the other record's
        length = fields.get("x-payload-length")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": None if length is None else int(length),
        "payload_digest": digest,
        "payload": payload if keep and not revisit else None,
    }


_ARROW = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()),
])
_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read_warc(
    spark: SparkSession, path: str, keep_payload: bool = True, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """The records of all archives below ``path``, in the columns of ``_SCHEMA``.

    A record counts if the chain of records from the start of its file leads
    to it.  A damaged or cut off record ends its file.  Revisit records give
    the length and digest of the payload that they refer to and no payload.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select("path", F.col("length").alias("size")).where("size > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.withColumn("start", starts).withColumn("end", F.least(F.col("start") + range_bytes, "size"))
    work = Workspace(spark)
    ranges = work.store(ranges, "ranges")
    longest, total = ranges.agg(F.max("start"), F.count(F.lit(1))).first()
    tasks = max(1, min(total, 10_000))

    entries = ranges.where("start = 0").select("path", F.col("start").alias("offset"))
    if longest:
        jumps = work.store(
            ranges.repartition(tasks, "path", "start").mapInPandas(_candidates, "path string, offset long, next long"),
            "jumps-0",
        )
        entries = work.store(entries, "entries-0")
        for step in range(1, math.ceil(math.log2(longest // range_bytes + 1)) + 1):
            reached = entries.join(jumps, ["path", "offset"]).select("path", F.col("next").alias("offset"))
            entries = work.store(entries.unionByName(reached).distinct(), f"entries-{step}")
            ahead = jumps.select("path", F.col("offset").alias("next"), F.col("next").alias("beyond"))
            jumps = work.store(
                jumps.join(ahead, ["path", "next"]).select("path", "offset", F.col("beyond").alias("next")),
                f"jumps-{step}",
            )
    start = (F.floor(F.col("offset") / range_bytes) * range_bytes).cast("long")
    entered = entries.withColumn("start", start).join(ranges, ["path", "start"])
    # A record may be longer than a range and the chain enter each range once at most.
    first = Window.partitionBy("path", "start").orderBy("offset")
    entered = entered.withColumn("n", F.row_number().over(first)).where("n = 1").select("path", "size", "offset", "end")
    return entered.repartition(tasks, "path", "offset").mapInArrow(_records(keep_payload), _SCHEMA)
