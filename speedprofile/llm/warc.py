"""Web archives with duplicate payloads stored once, and a globally ordered index of their captures.

write_archives() turns pages into WARC files: a payload that occurs again becomes a revisit record
that refers to its first occurrence. read_archives() parses the files and sorts the captures of each,
which gives one run per archive. merge_runs() deals the runs out by key range and merges those that
meet in a range with a loser tree, so the index is in order of URL key and time across all ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedprofile.llm.storage import new_file, open_read, open_write, prepare, written
from speedprofile.operators.joins import checked_broadcast
from speedprofile.session import fresh_location

ARCHIVE_BYTES = 1 << 30
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 100
_BROADCAST_REVISITS = 500_000
_CAPTURED = "1970-01-01T00:00:00Z"
_READ = 1 << 20

INDEX = (
    "urlkey string, timestamp string, page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)


def url_key(url: str) -> str:
    """The sort key of a URL: host labels reversed, then path and query, without scheme or www."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    labels = ",".join(reversed(host.split("."))) if host else ""
    return f"{labels}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int, url: str, payload: bytes, digest: str, captured: str, refers_to: int | None) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a smaller page_id has too."""
    large = pages.filter(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    repeated = firsts.filter(F.col("last") > F.col("refers_to")).drop("last")
    return large.join(repeated, "digest").filter(F.col("page_id") > F.col("refers_to")).distinct()


def write_archives(pages: DataFrame, folder: str | None = None, captured: str | None = None) -> DataFrame:
    """Write one WARC record per page; returns the manifest (archive, records) of the files.

    Pages have page_id, url and html; `captured` names a column with the capture time as text in
    WARC form, else all carry one date. A null html is an empty payload, a null url an empty one;
    rows without page_id are left out. Each record is a gzip member of its own.
    """
    spark = pages.sparkSession
    prepare(spark)
    folder = folder or fresh_location(spark, "archives")
    rows = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id",
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(F.col(captured) if captured else F.lit(None), F.lit(_CAPTURED)).alias("captured"),
    )
    rows = rows.withColumn("digest", F.sha2("html", 256))
    revisits = checked_broadcast(written(_revisits(rows), "revisits"), _BROADCAST_REVISITS)

    def write(batches):
        out, archive, size, records = None, "", 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    archive, size, records = new_file(folder, ".warc.gz"), 0, 0
                    out = open_write(archive)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                record = _record(row.page_id, row.url, row.html.encode(), row.digest, row.captured, refers_to)
                size += out.write(gzip.compress(record, 5, mtime=0))
                records += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [archive], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [archive], "records": [records]})

    typed = rows.join(revisits, ["page_id", "digest"], "left")
    return written(typed.mapInPandas(write, "archive string, records long"), "archive-manifest")


def _members(file) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each gzip member of a file."""
    offset, waiting = 0, b""
    while waiting or (waiting := file.read(_READ)):
        member, parts, length = zlib.decompressobj(31), [], 0
        while not member.eof:
            waiting = waiting or file.read(_READ)
            if not waiting:
                raise ValueError("an archive ends within a record")
            parts.append(member.decompress(waiting))
            length += len(waiting) - len(member.unused_data)
            waiting = member.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def _number(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def _capture(archive: str, offset: int, length: int, record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    block = rest[: int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload at {offset} of {archive} doesn't match its digest")
    url = warc.get("WARC-Target-URI", "")
    refers_to = _number(warc["WARC-Refers-To"]) if "WARC-Refers-To" in warc else None
    return (
        url_key(url), warc["WARC-Date"], _number(warc["WARC-Record-ID"]), url, warc["WARC-Type"],
        int(_fields(http)["Content-Length"]), digest, refers_to, archive, offset, length,
    )


def read_archives(manifest: DataFrame) -> DataFrame:
    """The captures of each archive as a run in order of URL key, time and page_id."""
    prepare(manifest.sparkSession)
    names = [field.split()[0] for field in INDEX.split(", ")]

    def read(batches):
        for batch in batches:
            for archive in batch["archive"]:
                with open_read(archive) as file:
                    run = sorted((_capture(archive, *member) for member in _members(file)), key=lambda c: c[:3])
                yield pd.DataFrame(run, columns=names).astype({"refers_to": "Int64"})

    partitions = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = manifest.select("archive").repartition(partitions, "archive")  # few bytes, much work
    return spread.mapInPandas(read, INDEX)


def merge_sorted(runs: Iterable[Iterable]) -> Iterator:
    """All items of sorted runs in order, by a loser tree: one comparison per level for each item."""
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    k = len(heads)
    if not k:
        return

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] <= heads[b])

    winners, losers = [*[0] * k, *range(k)], [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1]
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_runs(runs: DataFrame) -> DataFrame:
    """One index in order of URL key, time and page_id, within and across partitions.

    The three columns together split even a URL that a large part of all captures share. A range
    arrives as the pieces of the runs that fall into it; each ascending stretch is merged as a run.
    """
    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge(batches):
        frames = list(batches)
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        keys = list(zip(rows["urlkey"], rows["timestamp"], rows["page_id"], range(len(rows))))
        breaks = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
        order = [key[-1] for key in merge_sorted(keys[a:b] for a, b in zip(breaks, breaks[1:]))]
        for start in range(0, len(order), 10_000):
            yield rows.iloc[order[start : start + 10_000]]

    return runs.repartitionByRange(partitions, "urlkey", "timestamp", "page_id").mapInPandas(merge, INDEX)


def capture_index(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive pages and return the merged index that reading the archives gives."""
    runs = written(read_archives(write_archives(pages, folder)), "capture-runs")  # ranges are sampled from them first
    return merge_runs(runs)
