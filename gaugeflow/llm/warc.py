"""Web archives: pages as WARC records, a merged index of their captures, and reading back."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.decontamination import small
from gaugeflow.llm.storage import stored, table
from gaugeflow.llm.textarrays import slices
from gaugeflow.paths import filesystem
from gaugeflow.session import work_root

LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
# Index rows that one task merges, and those it turns into Python values at a time.
RANGE_ROWS, CURSOR_ROWS = 1_000_000, 256
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """A URL's sort key: its host's parts from last to first, then the rest, in lower case."""
    url = F.lower(F.coalesce(url, F.lit("")))
    parts = r"(?s)^(?:.*?://)?([^/?#]*)(.*)$"
    host = F.array_join(F.reverse(F.split(F.regexp_extract(url, parts, 1), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))


def record(page: dict) -> bytes:
    """One gzip member with the WARC record of a page, or of a revisit without its payload."""
    payload, first = page["payload"] or b"", page["refers_to"]
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page['id']}>", f"WARC-Date: {page['captured']}",
            f"WARC-Payload-Digest: sha256:{page['digest']}",
            "Content-Type: application/http; msgtype=response"]
    if page["url"]:
        head.append("WARC-Target-URI: " + page["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {REVISIT_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(1, wbits=31)
    lines = "\r\n".join(head).encode() + b"\r\n\r\n"
    return packer.compress(lines + http + payload + b"\r\n\r\n") + packer.flush()


def parsed(member: bytes) -> tuple[str, int, str, str, str | None]:
    """Id, payload bytes, payload digest, type and referred id of a record as archived.

    Length and digest of a response are taken from its payload; a revisit has
    none and states those of the payload it repeats.
    """
    head, _, body = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, rest = body.partition(b"\r\n\r\n")
    kind, page = fields["WARC-Type"], fields["WARC-Record-ID"][len("<urn:page:"):-1]
    if kind == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        return (page, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), kind,
                fields["WARC-Refers-To"][len("<urn:page:"):-1])
    payload = rest[:-4]
    return page, len(payload), hashlib.sha256(payload).hexdigest(), kind, None


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs, each read as it is used up, with a loser tree.

    Every row costs one comparison per level of the tree.
    """
    count, heads = len(runs), [iter(run) for run in runs]
    row = [next(head, None) for head in heads]

    def beats(a: int, b: int) -> bool:
        return row[b] is None or (row[a] is not None and (row[a], a) < (row[b], b))

    # Inner node i has children 2i and 2i+1; run j is leaf count + j.
    losers, winners = [0] * count, [*[0] * count, *range(count)]
    for i in range(count - 1, 0, -1):
        a, b = winners[2 * i], winners[2 * i + 1]
        winners[i], losers[i] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and row[best] is not None:
        yield row[best]
        row[best] = next(heads[best], None)
        i = (count + best) // 2
        while i:
            if beats(losers[i], best):
                best, losers[i] = losers[i], best
            i //= 2


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", captured_col: str | None = None,
                  range_rows: int = RANGE_ROWS) -> DataFrame:
    """Write every page to WARC files under ``folder`` and return the captures' merged index.

    The payload is the HTML in UTF-8 (null: empty). Of pages with equal
    payloads of at least ``LEAST_REVISIT_BYTES``, the one with the lowest id is
    a response and the others revisit it. The index has one row per record
    with a ``url_key``, the capture time, ``id`` and where the record lies
    (``archive``, ``start``, ``length``). Its files, in the order of their names,
    hold it ordered by key, time and id, so that the captures of a URL follow
    each other. Capture times come from the timestamps in ``captured_col``; where
    there is none, it is the time of this call. Rows without an id are left out.

    Each task writes files of its own, and the index names only those of
    finished tasks. Each archive's part of the index is a sorted run. The runs
    are merged in ranges of about ``range_rows`` rows, which bounds the memory
    of a task whatever the number of pages.
    """
    spark = pages.sparkSession
    kind = pages.schema[id_col].dataType.simpleString()
    captured = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    if captured_col:
        utc = F.to_utc_timestamp(F.col(captured_col), F.current_timezone())
        captured = F.coalesce(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), captured)
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("payload"),
        F.sha2(html, 256).alias("digest"), captured.alias("captured"))
    first = stored(rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("id").alias("first"), F.count("*").alias("k")).where("k > 1"),
                   "warc-repeats").drop("k")
    rows = rows.join(small(first), "digest", "left").select(
        "id", "url", "payload", "digest", "captured", url_key(F.col("url")).alias("url_key"),
        F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))

    def write(batches):
        files, root = filesystem(folder)
        entries, out, at, name = [], None, 0, None

        def run():
            out.close()
            entries.sort(key=lambda e: (e["url_key"], e["captured"], e["id"]))
            return pa.RecordBatch.from_pylist(entries, schema)

        for batch in slices(batches, "payload"):
            schema = pa.schema([("url_key", pa.string()), ("captured", pa.string()),
                                ("id", batch.schema.field("id").type), ("archive", pa.string()),
                                ("start", pa.int64()), ("length", pa.int64())])
            for page in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, at, entries = files.open_output_stream(f"{root}/{name}",
                                                                compression=None), 0, []
                member = record(page)
                out.write(member)
                entries.append({"url_key": page["url_key"], "captured": page["captured"],
                                "id": page["id"], "archive": name, "start": at, "length": len(member)})
                at += len(member)
                if at >= ARCHIVE_BYTES:
                    yield run()
                    out = None
        if out is not None:
            yield run()

    filesystem(folder)[0].create_dir(filesystem(folder)[1], recursive=True)
    index = f"url_key string, captured string, id {kind}, archive string, start long, length long"
    runs = stored(rows.mapInArrow(write, index), "warc-runs")

    def cursor(pieces):
        for piece in pieces:
            for at in range(0, piece.num_rows, CURSOR_ROWS):
                part = piece.slice(at, CURSOR_ROWS)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def merge(batches):
        parts: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            same = pc.run_end_encode(batch.column("archive"))
            start = 0
            for name, end in zip(same.values.to_pylist(), same.run_ends.to_pylist(), strict=True):
                parts.setdefault(name, []).append(batch.slice(start, end - start))
                start = end
        merged = merge_runs([cursor(pieces) for pieces in parts.values()])
        while rows := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in
                 zip(zip(*rows, strict=True), batch.schema, strict=True)], batch.schema.names)

    # The shuffle delivers the pieces of a run in any order; sorted by archive, each run is whole again.
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // range_rows))
    order = ["url_key", "captured", "id"]
    return stored(runs.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)
                  .mapInArrow(merge, index), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that an index names, as read from the WARC files in ``folder``.

    ``id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type``
    and ``refers_to``; ids keep the type they have in ``index``.
    """
    kind = index.schema["id"].dataType.simpleString()

    def read(batches):
        files, root = filesystem(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    source = files.open_input_file(f"{root}/{name}")
                found.append(parsed(source.read_at(row["length"], row["start"])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*found, strict=True),
                    [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()], strict=True)],
                ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # In the order of the files, so that each is read from front to back.
    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("archive", "start", "length").repartitionByRange(
        partitions, "archive", "start").sortWithinPartitions("archive", "start")
    return places.mapInArrow(
        read, "id string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to string").withColumns({"id": F.col("id").cast(kind),
                                               "refers_to": F.col("refers_to").cast(kind)})


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all records back."""
    archives = work_root(spark, "warc-archives")
    records = read_archives(archive_pages(table(spark, folder, "pages"), archives), archives)
    return records.withColumnRenamed("id", "page_id")
