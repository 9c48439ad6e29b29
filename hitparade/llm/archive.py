"""Web archives of stored pages, with a two-level index for reading single captures.

Pages are written as WARC records, each compressed by itself, so a record can be
read by offset and length alone. Captures are indexed by a sortable key: the
host's labels in reverse order, the rest of the url, the page's number. The
sorted entries are cut into compressed blocks; each index file ends with a
directory of its blocks' first keys, and a short list names the first key of
each index file. A lookup searches the list, then the file's directory, then one
block by bisection, and reads just that block and the records it names.

Payloads that occur again are stored once: other captures of them are revisits
that name the record holding it.

Files get names of their own for every attempt of a task, and only files named by
the list and the index are ever read, so retried and lost tasks do no harm.
"""

from __future__ import annotations

import bisect
import datetime as dt
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.corpus import read_table
from hitparade.session import new_work_dir, written
from hitparade.tasks import ship_by_value

#: Payloads of fewer bytes are stored every time.
LEAST_SHARED = 1000
#: Entries in a block of the index.
BLOCK = 256
_RECORD_ID = "<urn:page:{}>"


def capture_key(url: Column, page_id: Column) -> Column:
    """``com,example,www)/path`` for ``https://www.Example.com/path``, then the page's number; a null url sorts first.

    Both parts end with a zero character, so no key is the beginning of another's.
    """
    host = F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(F.coalesce(turned, F.lit("")), F.lit(")"), F.translate(F.coalesce(rest, F.lit("")), "\0", ""),
                    F.lit("\0"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit("\0"))


@dataclass(frozen=True)
class Archive:
    """``index_files`` has ``(first key, file)`` of every index file, in order of keys; one for each partition at most."""

    folder: str
    index_files: tuple[tuple[str, str], ...]


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One compressed record."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _RECORD_ID.format(page_id)),
            ("WARC-Target-URI", target), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    body = b""
    if refers_to is None:
        body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
        head.append(("Content-Type", "application/http; msgtype=response"))
    else:
        head += [("WARC-Refers-To", _RECORD_ID.format(refers_to)), ("Payload-Length", str(len(payload))),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head.append(("Content-Length", str(len(body))))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(text.encode() + body + b"\r\n\r\n") + packer.flush()


def read_record(packed: bytes) -> dict:
    """What a record says, with the digest of its payload taken anew where it holds one."""
    head, _, body = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = {k: None if fields.get(k) in (None, _RECORD_ID.format(None)) else int(fields[k].rpartition(":")[2][:-1])
            for k in ("WARC-Record-ID", "WARC-Refers-To")}
    out = {"page_id": page["WARC-Record-ID"], "record_type": fields["WARC-Type"], "refers_to": page["WARC-Refers-To"]}
    if fields["WARC-Type"] == "revisit":
        return out | {"payload_bytes": int(fields["Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:]}
    payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def _write_records(folder: str, date: str):
    def run(batches):
        system, path = _open_folder(folder)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            places = []
            for key, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                packed = _record(page_id, url, html.encode(), digest, refers_to, date)
                out.write(packed)
                places.append((key, name, at, len(packed)))
                at += len(packed)
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "file", "at", "size"), p)) for p in places],
                                             pa.schema([("key", "string"), ("file", "string"), ("at", "int64"), ("size", "int64")]))
        if out:
            out.close()
    return run


def _write_index(folder: str):
    """Sorted entries as compressed blocks, followed by the directory of blocks and its length."""
    def run(batches):
        system, path = _open_folder(folder)
        name, out, at, directory, block = f"{uuid.uuid4().hex}.index", None, 0, [], []

        def close_block():
            nonlocal at
            packed = zlib.compress(json.dumps(block).encode())
            out.write(packed)
            directory.append((block[0][0], at, len(packed)))
            at += len(packed)
            block.clear()

        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                block.append(entry)
                if len(block) == BLOCK:
                    close_block()
        if out:
            if block:
                close_block()
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + len(tail).to_bytes(8, "little"))
            out.close()
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "file": [name]})
    return run


def write_archive(pages: DataFrame) -> Archive:
    """Archives every row of ``pages`` (``page_id``, ``url``, ``html``) in a new folder of the shared work folder.

    Of the captures with one payload of at least 1000 bytes, the one with the largest ``page_id`` is
    the response (all of them, should its row be repeated). A null page has an empty payload. A null
    ``page_id`` is kept as such; its capture is a response unless others hold the payload.
    """
    folder = new_work_dir(pages.sparkSession, "archive")
    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "holder")
    typed = rows.join(written(shared, "shared-payloads"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    places = written(typed.select(capture_key(F.col("url"), F.col("page_id")).alias("key"), "page_id", "url", "html", "digest",
                                  "refers_to").mapInArrow(_write_records(folder, date), "key string, file string, at long, size long"),
                     "record-places")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = places.repartitionByRange(parts, "key", "file", "at").sortWithinPartitions("key", "file", "at").mapInArrow(
        _write_index(folder), "first string, file string").collect()
    return Archive(folder, tuple(sorted((r["first"], r["file"]) for r in files)))


class IndexReader:
    """Finds entries by the start of their key, keeping the last directory and block read."""

    def __init__(self, archive: Archive):
        self.system, self.path = _open_folder(archive.folder)
        self.firsts = [first for first, _ in archive.index_files]
        self.files = [file for _, file in archive.index_files]
        self.directory: tuple[int, list] = (-1, [])
        self.block: tuple[tuple[int, int], list] = ((-1, -1), [])

    def _read(self, name: str, at: int, size: int) -> bytes:
        with self.system.open_input_file(f"{self.path}/{name}") as f:
            return f.read_at(size, at)

    def _blocks(self, file: int) -> list:
        if self.directory[0] != file:
            with self.system.open_input_file(f"{self.path}/{self.files[file]}") as f:
                end = f.size() - 8
                size = int.from_bytes(f.read_at(8, end), "little")
                self.directory = file, json.loads(zlib.decompress(f.read_at(size, end - size)))
        return self.directory[1]

    def _entries(self, file: int, number: int) -> list:
        if self.block[0] != (file, number):
            _, at, size = self._blocks(file)[number]
            self.block = (file, number), json.loads(zlib.decompress(self._read(self.files[file], at, size)))
        return self.block[1]

    def find(self, start: str) -> Iterator[tuple[str, str, int, int]]:
        """Entries whose key begins with ``start``, in order."""
        file = max(0, bisect.bisect_left(self.firsts, start) - 1)
        number = None
        while file < len(self.files):
            blocks = self._blocks(file)
            if number is None:
                number = max(0, bisect.bisect_left(blocks, start, key=lambda b: b[0]) - 1)
            while number < len(blocks):
                entries = self._entries(file, number)
                for k in range(bisect.bisect_left(entries, start, key=lambda e: e[0]), len(entries)):
                    if not entries[k][0].startswith(start):
                        return
                    yield tuple(entries[k])
                number += 1
            file, number = file + 1, 0


def _found(archive: Archive):
    def run(batches):
        index, handles = IndexReader(archive), {}
        for batch in batches:
            records = []
            for start in batch.column(0).to_pylist():
                for _, name, at, size in index.find(start):
                    if name not in handles:
                        if len(handles) > 64:
                            handles.clear()
                        handles[name] = index.system.open_input_file(f"{index.path}/{name}")
                    records.append(read_record(handles[name].read_at(size, at)))
            yield pa.RecordBatch.from_pylist(records, pa.schema([
                ("page_id", "int64"), ("payload_bytes", "int64"), ("payload_digest", "string"), ("record_type", "string"),
                ("refers_to", "int64")]))
    return run


ship_by_value(__name__)


def find_captures(archive: Archive, keys: DataFrame) -> DataFrame:
    """The records whose capture key begins with one of ``keys`` (column ``key``); repeated keys count once.

    Keys are dealt out in order, so a task reads neighbouring blocks, and a much-captured url is no burden
    to one task as long as it is asked for by whole capture keys.
    """
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = keys.select("key").distinct().repartitionByRange(parts, "key").sortWithinPartitions("key")
    return wanted.mapInArrow(_found(archive), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every stored page and reads all captures back through the index."""
    pages = read_table(spark, data_dir, "pages")
    archive = write_archive(pages)
    return find_captures(archive, pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key")))
