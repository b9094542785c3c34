"""WARC archives of web pages and a globally ordered index of their captures.

Records are written by Spark's text writer, whose line separator is the blank
lines that end a WARC record, so archives go wherever Spark writes and a lost
task is repeated cleanly.  A payload that occurs again becomes a revisit
record without payload.  Reading parses each file into a run of captures
sorted by URL key and time; the runs are range-partitioned and merged by a
loser tree into one ordered history.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.llm.stored import stored
from actlens.operators.relational import checked_broadcast

RECORD_END = "\r\n\r\n"
FILE_BYTES = 128 << 20
SMALL_PAYLOAD = 16 << 10
HEADER_BYTES = 4 << 10
RANGE_CAPTURES = 100_000
CAPTURES = ("url_key string, captured timestamp, page_id long, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, offset long, length long, file string")


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    """A record's URN: a version 8 UUID that holds the page's id."""
    h = f"{page_id & 0xFFFFFFFFFFFFFFFF:016x}"
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8000-8000-00000000{h[12:]}>"


def page_of(urn: str) -> int:
    h = urn.strip("<>").removeprefix("urn:uuid:").replace("-", "")
    value = int(h[:12] + h[28:], 16)
    return value - (1 << 64) if value >> 63 else value


def record(page_id: int, url: str | None, payload: bytes, captured: int, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that refers to another page's response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {datetime.fromtimestamp(captured, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:  # control characters would break the header
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block


def url_key(url: str | None) -> str:
    """A sort key that keeps a host's pages together: reversed host labels, then path and query."""
    host, slash, rest = re.sub(r"^[^:/?#]*://", "", url or "").partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def _payloads(batch: pa.RecordBatch) -> list[bytes]:
    return [(x or "").encode() for x in batch.column("payload").to_pylist()]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = _payloads(batch)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array([digest(p) for p in payloads], pa.string()),
                                          pa.array([len(p) for p in payloads], pa.int64())], ["page_id", "digest", "size"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), _payloads(batch),
                   batch.column("captured").to_pylist(), batch.column("refers_to").to_pylist())
        yield pa.RecordBatch.from_pydict({"value": pa.array([record(*r).decode() for r in rows], pa.string())})


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per page (page_id, url, payload, captured) to a new folder.

    ``captured`` is in seconds since 1970, in the years 1 to 9999.  Of equal
    payloads of at least ``min_revisit_bytes``, that of the largest page_id is
    the response and the others revisit it.  A null payload is empty; pages
    without an id aren't archived.  page_ids must differ.

    Files are cut by bytes: pages are written by class of size, and the larger
    they are, the fewer go to one file.  A file holds about ``FILE_BYTES`` at
    most, or a single larger page.
    """
    pages = pages.filter("page_id is not null")
    found = pages.select("page_id", "payload").mapInArrow(_digests, "page_id long, digest string, size long")
    found = stored(found.filter(F.col("size") >= min_revisit_bytes), "payload-digests")
    # stored first, so that the join can split a payload that very many pages share
    last = stored(found.groupBy("digest").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
                  .filter("first < last").select("digest", "last"), "repeated-payloads")
    repeats = stored(found.join(last, "digest").filter("page_id < last").select("page_id", F.col("last").alias("refers_to"))
                     .distinct(), "revisits")
    size = F.octet_length(F.coalesce("payload", F.lit(""))) + 4 * F.length(F.coalesce("url", F.lit("")))
    size_class = F.greatest(F.ceil(F.log2(F.greatest(size, F.lit(1)) / SMALL_PAYLOAD)), F.lit(0)).cast("int")
    classes = sorted(r[0] for r in pages.select(size_class).distinct().collect()) or [0]  # 18 at most
    for one in classes:
        rows = pages.filter(size_class == one).join(checked_broadcast(repeats), "page_id", "left")
        records = max(FILE_BYTES // ((SMALL_PAYLOAD << one) + HEADER_BYTES), 1)
        (rows.select("page_id", "url", "payload", "captured", "refers_to").mapInArrow(_records, "value string")
         .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records).text(f"{path}/size-{one}"))


def parse(content: memoryview | bytes, file: str) -> list[tuple]:
    """The captures of one archive file, sorted by URL key, time and page."""
    content, at, found = bytes(content), 0, []
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in content[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        payload = content.index(b"\r\n\r\n", body) + 4
        size = int(re.search(rb"Content-Length: (\d+)", content[body:payload])[1])
        kind, url = head["WARC-Type"], head.get("WARC-Target-URI")
        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and digest(content[payload:end]) != stated:
            raise ValueError(f"damaged record at byte {at} of {file}")
        refers = head.get("WARC-Refers-To")
        when = datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
        found.append((url_key(url), when, page_of(head["WARC-Record-ID"]), url, size, stated, kind,
                      page_of(refers) if refers else None, at, end - at, file))
        at = end + len(RECORD_END)
    return sorted(found, key=lambda c: c[:3])


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of matches."""
    k = len(runs)
    if not k:
        return
    place = [0] * k
    head = lambda i: (0, runs[i][place[i]][:3]) if place[i] < len(runs[i]) else (1, ())
    heads, losers = [head(i) for i in range(k)], [-1] * k
    for leaf in range(k):
        winner, node = leaf, (leaf + k) // 2
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[node] = winner
    while heads[losers[0]][0] == 0:
        winner = losers[0]
        yield runs[winner][place[winner]]
        place[winner] += 1
        heads[winner] = head(winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


SCHEMA = pa.schema([("url_key", pa.string()), ("captured", pa.timestamp("us", "UTC")), ("page_id", pa.int64()),
                    ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("offset", pa.int64()),
                    ("length", pa.int64()), ("file", pa.string())])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            yield _table(parse(content.as_buffer(), file), SCHEMA)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            run = runs.setdefault(row[-1], [])
            if run and row[:3] < run[-1][:3]:  # a reader may hand over a run in several stretches
                runs[f"{row[-1]}#{len(runs)}"] = runs[row[-1]]
                run = runs[row[-1]] = []
            run.append(row)
    part: list[tuple] = []
    for row in merge_runs(list(runs.values())):
        part.append(row)
        if len(part) == 10_000:
            yield _table(part, SCHEMA)
            part = []
    yield _table(part, SCHEMA)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures of a folder of archives, ordered by URL key, time and page.

    Every payload is checked against its digest.  The ranges that are merged
    grow in number with the captures, so each one's runs stay small.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").option("recursiveFileLookup", True)
             .schema("path string, modificationTime timestamp, length long, content binary").load(path))
    runs = stored(files.select("path", "content").mapInArrow(_parse, CAPTURES), "capture-runs")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs.count() // RANGE_CAPTURES)
    return runs.repartitionByRange(parts, "url_key", "captured", "page_id").mapInArrow(_merge, CAPTURES)
