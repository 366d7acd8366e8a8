"""Web archives in WARC format with a two-level index of their captures."""

from __future__ import annotations

import gzip
import hashlib
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.storage import new_file, open_file, stored

BLOCK_LINES = 1000
LEAST_BYTES = 100
FILES = "first_key string, last_key string, archive string, index string, directory string, captures long"
CAPTURES = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The sort key of a URL: host labels from the last to the first, then the rest, as in "org,example,www)/a?b"."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, pattern, 1)), r"\.")), ",")
    return F.when(url.rlike(pattern), F.concat(host, F.lit(")"), F.regexp_extract(url, pattern, 2))).otherwise(
        F.coalesce(url, F.lit("")))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "none") else None


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of the page but not its payload."""
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["payload"])
    fields = {"WARC-Type": page["record_type"], "WARC-Record-ID": _name(page["page_id"]), "WARC-Date": date,
              "WARC-Target-URI": json.dumps(page["url"] or "", ensure_ascii=False)[1:-1],  # no line breaks in a header
              "WARC-Payload-Digest": f"sha256:{page['payload_digest']}"}
    if revisit:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _name(page["refers_to"])}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The page in a WARC record; a payload that does not match its digest raises an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": json.loads(f'"{fields["WARC-Target-URI"]}"'),
            "payload": payload if response else None, "payload_bytes": int(size), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To"))}


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page (page_id, url, html; other columns are ignored) and the index of all records.

    The payload is the html in UTF-8; null is empty. Of pages with the same payload of at least 100 bytes, the one with
    the smallest page_id is a response and the others are revisits that refer to it. Shorter payloads are all responses.
    Pages without an id revisit one that has an id, if there is one; a null url is stored as "".

    Records are sorted by reversed-host URL key over all archives. Each task writes an archive (one gzip member per
    record), an index (compressed blocks of sorted keys with each record's position) and a sparse directory with the
    first key and position of every block. Returns one row per archive with its range of keys and the three paths.
    ``date`` is the capture date of the records. An empty table gives no files.
    """

    def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every page as a compressed response: what is shuffled later is small and ready to be written."""
        for batch in batches:
            pages = [page | {"payload_bytes": len(page["payload"]), "record_type": "response",
                             "payload_digest": hashlib.sha256(page["payload"]).hexdigest()} for page in batch.to_pylist()]
            yield pa.record_batch({
                "page_id": batch["page_id"], "url": batch["url"],
                "payload_bytes": pa.array([page["payload_bytes"] for page in pages], pa.int64()),
                "payload_digest": pa.array([page["payload_digest"] for page in pages], pa.string()),
                "response": pa.array([gzip.compress(record(page, date), 6, mtime=0) for page in pages], pa.binary())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, at, keys, lines = None, 0, [], []
        for batch in batches:
            for page in batch.to_pylist():
                if path is None:
                    path, out = new_file(folder, "warc.gz")
                data = page["response"] or gzip.compress(record(page, date), 6, mtime=0)
                out.write(data)
                keys.append(page["key"])
                lines.append(json.dumps([page["key"], at, len(data)]))
                at += len(data)
        if path is None:
            return
        out.close()
        index, out = new_file(folder, "index.gz")
        blocks, place = [], 0
        for start in range(0, len(lines), BLOCK_LINES):
            data = gzip.compress("\n".join(lines[start:start + BLOCK_LINES]).encode(), 6, mtime=0)
            out.write(data)
            blocks.append(json.dumps([keys[start], place, len(data)]))
            place += len(data)
        out.close()
        directory, out = new_file(folder, "directory")
        out.write("\n".join(blocks).encode())
        out.close()
        yield pa.record_batch({"first_key": [keys[0]], "last_key": [keys[-1]], "archive": [path], "index": [index],
                               "directory": [directory], "captures": [len(lines)]})

    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload")).mapInArrow(
        respond, "page_id long, url string, payload_bytes long, payload_digest string, response binary")
    owners = pages.select(F.col("page_id").cast("long").alias("page_id"), html.alias("payload"))
    first = (owners.where(F.octet_length("payload") >= LEAST_BYTES).groupBy(F.sha2("payload", 256).alias("payload_digest"))
             .agg(F.min("page_id").alias("first_id")))
    revisit = (F.col("payload_bytes") >= LEAST_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    typed = rows.join(first, "payload_digest", "left").withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("first_id")),
        "response": F.when(~revisit, F.col("response")),
        "key": url_key(F.col("url"))}).drop("first_id")
    placed = typed.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(placed.mapInArrow(write, FILES), "archives")


class Archive:
    """One archive with its index; ``paths`` is a row of what ``write_archives`` returned."""

    def __init__(self, paths: dict):
        with open_file(paths["directory"]) as file:
            self.blocks = [json.loads(line) for line in file.read().decode().split("\n")]
        self.index, self.records = open_file(paths["index"]), open_file(paths["archive"])

    def _block(self, at: int) -> list:
        _, place, size = self.blocks[at]
        return [json.loads(x) for x in gzip.decompress(self.index.read_at(size, place)).decode().split("\n")]

    def _page(self, line: list) -> dict:
        return parse(gzip.decompress(self.records.read_at(line[2], line[1])))

    def pages(self) -> Iterator[dict]:
        """Every capture, in the order of the index."""
        return (self._page(line) for at in range(len(self.blocks)) for line in self._block(at))

    def find(self, key: str) -> Iterator[dict]:
        """The captures of one URL key: a search in the directory, one in the blocks found, then reads of the records."""
        # The key may begin in the block before the first one that starts with it.
        at = max(0, bisect_left(self.blocks, key, key=lambda block: block[0]) - 1)
        while at < len(self.blocks) and self.blocks[at][0] <= key:
            lines = self._block(at)
            start, end = (search(lines, key, key=lambda line: line[0]) for search in (bisect_left, bisect_right))
            yield from map(self._page, lines[start:end])
            at += 1

    def close(self) -> None:
        self.index.close()
        self.records.close()


def read_archives(files: DataFrame) -> DataFrame:
    """Every capture in the archives, found through their indexes and read back.

    Returns page_id, url, payload (null for revisits), payload_bytes, payload_digest (bare SHA-256 in hex, both of the
    full payload), record_type and refers_to (the page_id of the response, for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for paths in batch.to_pylist():
                archive, found = Archive(paths), []
                for page in archive.pages():
                    found.append(page)
                    if len(found) == 1000:
                        yield pa.RecordBatch.from_pylist(found, fields)
                        found = []
                yield pa.RecordBatch.from_pylist(found, fields)
                archive.close()

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64())])
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a number keeps small rows apart
    return files.repartition(tasks, "archive").mapInArrow(read, CAPTURES)


def captures_of(files: DataFrame, url: str) -> list[dict]:
    """All captures of a URL, in the order of their page_id."""
    key = files.sparkSession.range(1).select(url_key(F.lit(url))).first()[0]
    found = []
    for paths in files.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("first_key").collect():
        archive = Archive(paths.asDict())
        found += archive.find(key)
        archive.close()
    return sorted(found, key=lambda page: (page["page_id"] is None, page["page_id"]))
