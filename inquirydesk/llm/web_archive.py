"""Write web captures as WARC archives, read them back, and merge their indexes.

Archives are written with Spark's text writer: a record ends with two line breaks, which is the
writer's separator between rows.  Each archive is sorted by URL key and capture time, so reading it
yields a sorted run of index entries.  The runs are dealt out by ranges of the key, and each range
merges its runs with a loser tree; the ranges follow one another, which orders all captures.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored once; repeats refer to the stored capture.
REVISIT_BYTES = 1000
#: Payload bytes in an archive file, before compression.
ARCHIVE_BYTES = 16 << 20
END = "\r\n\r\n"
RECORD_NAME = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string"


def url_key(url: Column) -> Column:
    """A sort key that keeps a domain's captures together: reversed host, then the path."""
    parts = F.regexp_extract(F.lower(url), r"^(?:[a-z0-9+.-]+://)?([^/?#]*)([^#]*)", 1), F.regexp_extract(F.lower(url), r"^(?:[a-z0-9+.-]+://)?([^/?#]*)([^#]*)", 2)
    return F.concat(F.array_join(F.reverse(F.split(parts[0], r"\.")), ","), F.lit(")"), parts[1])


def _records(pages: DataFrame, captured_at: Column) -> DataFrame:
    """``pages`` (page_id, url, html) as WARC records, with the sort key of each."""
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"), F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
    )
    digests = captures.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", F.sha1(F.encode("payload", "UTF-8")).alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored"), F.min("page_id").alias("least")).where("stored > least")
    repeats = digests.join(stored, "digest").where("page_id < stored").groupBy("page_id", "digest").agg(F.max("stored").alias("refers_to"))
    size = captures.agg(F.coalesce(F.sum(F.octet_length("payload")), F.lit(0))).head()[0]
    files = max(1, math.ceil(size / ARCHIVE_BYTES))
    rows = captures.repartition(files, "page_id").join(repeats.select("page_id", "refers_to"), "page_id", "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_NAME}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.col("captured_at")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.encode("payload", "UTF-8")))),
        F.when(again, line("WARC-Profile", F.lit(REVISIT_PROFILE))), F.when(again, line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_NAME}"), F.col("refers_to"), F.lit(">")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(http) + F.when(again, 0).otherwise(F.octet_length("payload"))),
    )
    record = F.concat(head, F.lit(END), http, F.when(again, "").otherwise(F.col("payload")))
    return rows.select(url_key(F.col("url")).alias("url_key"), "captured_at", "page_id", record.alias("record"))


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> None:
    """Write one record per row of ``pages`` to gzip archives in ``folder``, which must be new.

    Null urls and payloads count as empty.  Of equal payloads of ``REVISIT_BYTES`` or more, the
    capture with the largest page_id is stored; the others are revisit records.
    """
    order = ["url_key", "captured_at", "page_id"]
    _records(pages, captured_at).sortWithinPartitions(*order).select("record").write.text(folder, compression="gzip", lineSep=END)


def parsed(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:40]!r}")
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        if archive.read(4) != END.encode():
            raise ValueError(f"{headers.get('warc-record-id')} doesn't end where its length says")
        yield headers, block


def _number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(RECORD_NAME)
    return int(digits) if digits else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One index entry per record; every stored payload is checked against its digest."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = []
                for headers, block in parsed(gzip.open(io.BytesIO(content.as_buffer()))):
                    http, _, payload = block.partition(END.encode())
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if headers["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
                        raise ValueError(f"{headers['warc-record-id']} is damaged")
                    rows.append({
                        "captured_at": headers["warc-date"], "page_id": _number(headers["warc-record-id"]), "url": headers["warc-target-uri"], "payload_bytes": length,
                        "payload_digest": digest, "record_type": headers["warc-type"], "refers_to": _number(headers.get("warc-refers-to")), "archive": path.as_py(),
                    })
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=plain)

    fields = ENTRY.split(", ", 1)[1]
    plain = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in fields.split(", ")])
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(entries, fields).withColumn("url_key", url_key(F.col("url")))


def merged_runs(runs: list[Iterator], key: Callable) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match.

    Replacing the winner replays only the matches on its way to the root: log2(k) comparisons.
    """
    k = len(runs)
    heads = [next(run, None) for run in runs]
    keys = [(head is None, None if head is None else key(head)) for head in heads]

    def beats(a: int, b: int) -> bool:
        if keys[a][0] or keys[b][0]:
            return not keys[a][0]
        return (keys[a][1], a) < (keys[b][1], b)

    losers = [-1] * k
    for i in range(k):
        winner, node = i, (i + k) // 2
        while node and losers[node] >= 0:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while k and not keys[winner := losers[0]][0]:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = (heads[winner] is None, None if heads[winner] is None else key(heads[winner]))
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def capture_history(entries: DataFrame) -> DataFrame:
    """All index entries, ordered by URL key, capture time and page."""
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        runs = [iter(list(run)) for _, run in groupby(rows, key=lambda r: r["archive"])]
        held = []
        for row in merged_runs(runs, lambda r: (r["url_key"], r["captured_at"], r["page_id"] is not None, r["page_id"])):
            held.append(row)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=schema)

    schema = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in ENTRY.split(", ")])
    columns = entries.select(*[f.split()[0] for f in ENTRY.split(", ")])
    return columns.repartitionByRange(*order).sortWithinPartitions("archive", *order).mapInArrow(merge, ENTRY)
