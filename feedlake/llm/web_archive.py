"""WARC archives of web pages with a two-level capture index.

Captures are listed in the order of their reversed-host URL keys, in compressed blocks. Each
index file has a directory with the first key of every block, and a short table
has the first key of every index file. A search goes from the table to the directory to one block to the
record's byte range.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import json
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import saved
from feedlake.session import fresh_dir, ship_package

URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", re.I | re.S)
PAGE_URN = "urn:x-page:"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean"
# Records of one archive file that a task reads together.
READ_BYTES = 64 << 20
# Captures that a search hands on together, give or take one index block.
MOST_FOUND = 10_000


def url_key(url: str | None) -> str:
    """Host parts in reverse, then port, path and query: ``com,example)/path?x=1``.

    The host is lower-cased and loses a leading ``www``; fragments don't count. Null gives the empty key.
    """
    found = URL.match((url or "").strip())
    if not found:
        return (url or "").strip()
    host = found[1].lower().removeprefix("www.")
    return f"{','.join(reversed(host.split('.')))}{found[2] or ''}){found[3] or '/'}"


def url_keys(batch: pd.Series) -> pd.Series:
    return batch.map(url_key)


def _header(fields: dict[str, object]) -> bytes:
    """Header lines; control characters in values are percent-encoded, null values left out."""
    clean = {name: re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", str(value)) for name, value in fields.items() if value is not None}
    return "".join(f"{name}: {value}\r\n" for name, value in clean.items()).encode()


def _whole(value: object) -> int | None:
    return None if pd.isna(value) else int(value)


def page_record(page_id: int | None, url: str | None, payload: bytes | None, payload_bytes: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes}) + b"\r\n"
    block = http + (payload or b"" if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_URN}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(b"WARC/1.1\r\n" + _header(fields) + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def read_record(data: bytes) -> dict[str, object]:
    """The fields of ``RECORD_SCHEMA`` from a compressed record, with its ``payload``.

    ``intact`` tells whether the payload has the stated length and digest; a revisit has none to check.
    """
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    page, target = (fields.get(name, "").strip("<>").removeprefix(PAGE_URN) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(page) if page else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(target) if target else None,
        "payload_bytes": length,
        "payload_digest": digest.hex(),
        "intact": revisit or (len(payload) == length and _sha1(payload) == digest),
        "payload": None if revisit else payload,
    }


def _sha1(data: bytes) -> bytes:
    import hashlib

    return hashlib.sha1(data, usedforsecurity=False).digest()


def _record_writer(folder: str, date: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A repeated task writes a file of its own; the captures name only the files of tasks that ended well.
        files, where = fs.FileSystem.from_uri(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                out = out or files.open_output_stream(f"{where}/{name}", compression=None)
                record = page_record(_whole(row.page_id), row.url, row.payload, row.payload_bytes, row.sha1, _whole(row.refers_to), date)
                out.write(record)
                rows.append((url_key(row.url), name, offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])
        if out:
            out.close()

    return write


def _index_writer(folder: str, block_lines: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, where = fs.FileSystem.from_uri(folder)
        lines = (row for batch in batches for row in batch[["key", "file", "offset", "length"]].values.tolist())
        name, out, offset, directory, last = f"{uuid.uuid4().hex}.idx.gz", None, 0, [], ""
        while block := [line for _, line in zip(range(block_lines), lines)]:
            out = out or files.open_output_stream(f"{where}/{name}", compression=None)
            data = gzip.compress("\n".join(map(json.dumps, block)).encode(), compresslevel=4, mtime=0)
            out.write(data)
            directory.append([block[0][0], offset, len(data)])
            offset, last = offset + len(data), block[-1][0]
        if out:
            out.close()
            with files.open_output_stream(f"{where}/{name}.directory") as sparse:
                sparse.write(json.dumps(directory).encode())
            yield pd.DataFrame([(name, directory[0][0], last)], columns=["index_file", "first_key", "last_key"])

    return write


def write_archive(pages: DataFrame, id_col: str, url_col: str, html_col: str, folder: str, least_revisit: int = 1000, date: str = "1970-01-01T00:00:00Z", block_lines: int = 3000) -> DataFrame:
    """Write pages as WARC records under ``folder`` and index them; returns the table of index files.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the largest id is written as a
    response and the others as revisits that refer to it. Null pages count as empty, pages without an id are always
    responses, and repeated rows are written each. ``folder`` is a new one that all executors share.
    """
    ship_package(pages.sparkSession)
    files, where = fs.FileSystem.from_uri(folder)
    files.create_dir(where, recursive=True)
    payload = F.coalesce(F.encode(pages[html_col], "utf-8"), F.lit(b""))
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload")).withColumn("payload_bytes", F.length("payload").cast("long"))
    repeated = (
        rows.where(F.col("payload_bytes") >= least_revisit)
        .groupBy("sha1", "payload_bytes")
        .agg(F.max("page_id").alias("response_id"), F.min("page_id").alias("least_id"))
        .where("least_id < response_id")
        .drop("least_id")
    )
    refers_to = F.when(F.col("page_id") < F.col("response_id"), F.col("response_id")).alias("refers_to")
    marked = rows.join(repeated, ["sha1", "payload_bytes"], "left").select("page_id", "url", "payload", "payload_bytes", "sha1", refers_to)
    captures = saved(marked.mapInPandas(_record_writer(folder, date), "key string, file string, offset long, length long"))
    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return saved(ordered.mapInPandas(_index_writer(folder, block_lines), "index_file string, first_key string, last_key string"))


def _file_finder(index_files: DataFrame):
    """A column function from a URL key to the index files that may hold it, by binary search."""
    ranges = sorted((row["first_key"], row["last_key"], row["index_file"]) for row in index_files.collect())
    first_keys, last_keys, names = ([row[place] for row in ranges] for place in range(3))

    @F.pandas_udf("array<string>")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series([names[bisect.bisect_left(last_keys, key) : bisect.bisect_right(first_keys, key)] for key in keys], dtype=object)

    return find


def _capture_finder(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, where = fs.FileSystem.from_uri(folder)
        name, source, directory, first_keys, number, lines, keys = None, None, [], [], None, [], []
        columns, found = ["key", "file", "offset", "length"], []
        for batch in batches:
            for index_file, key in zip(batch["index_file"], batch["key"]):
                if index_file != name:
                    name, number = index_file, None
                    with files.open_input_stream(f"{where}/{name}.directory") as sparse:
                        directory = json.loads(sparse.read())
                    source, first_keys = files.open_input_file(f"{where}/{name}"), [entry[0] for entry in directory]
                # Captures of the key may begin in the block before the first that starts with it.
                at = max(0, bisect.bisect_left(first_keys, key) - 1)
                while at < len(directory) and first_keys[at] <= key:
                    if at != number:
                        _, offset, length = directory[at]
                        source.seek(offset)
                        lines = [json.loads(line) for line in gzip.decompress(source.read(length)).split(b"\n")]
                        number, keys = at, [line[0] for line in lines]
                    found += lines[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]
                    at += 1
                    # A URL may have any number of captures.
                    if len(found) >= MOST_FOUND:
                        yield pd.DataFrame(found, columns=columns)
                        found = []
        yield pd.DataFrame(found, columns=columns)

    return find


def _record_reader(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, where = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            records = []
            for file, offset, length in zip(batch["file"], batch["offset"], batch["length"]):
                if file != name:
                    name, source = file, files.open_input_file(f"{where}/{file}")
                source.seek(offset)
                record = read_record(source.read(length))
                records.append([record[field] for field in names])
            table = pd.DataFrame(records, columns=names)
            yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    return read


def read_captures(urls: DataFrame, url_col: str, index_files: DataFrame, folder: str) -> DataFrame:
    """Find all captures of the given URLs in an archive and read their records.

    Returns the columns of ``RECORD_SCHEMA``, one row per capture however often its URL is asked for. URLs that the
    archive lacks give no rows, and a null URL finds the pages without one.
    The table of index files is sent to the tasks; it has one row per index file, not per capture.
    """
    ship_package(urls.sparkSession)
    keys = urls.select(F.pandas_udf(url_keys, "string")(urls[url_col]).alias("key")).distinct()
    asked = keys.select(F.explode(_file_finder(index_files)("key")).alias("index_file"), "key")
    asked = asked.repartitionByRange("index_file", "key").sortWithinPartitions("index_file", "key")
    captures = asked.mapInPandas(_capture_finder(folder), "key string, file string, offset long, length long")
    stretch = F.floor(F.col("offset") / READ_BYTES)
    ordered = captures.repartition("file", stretch).sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(_record_reader(folder), RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Write pages to a new archive in the shared folder, then read every page back by its URL."""
    folder = fresh_dir(pages.sparkSession, "warc")
    index_files = write_archive(pages, id_col, url_col, html_col, folder)
    return read_captures(pages, url_col, index_files, folder)
