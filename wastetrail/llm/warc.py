"""Web archives (WARC 1.1) written from and read into tables of payload chunks.

A payload travels as rows of record id and chunk number, so neither writing nor
reading holds a whole record in memory. Each chunk read carries the size and
SHA-1 of the payload up to its end; a record's last chunk has those of the
whole. Each task writes one archive, a gzip member per record, under a
temporary name first, so a task that runs again leaves no half archive.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from wastetrail.plans.workspace import new_folder, persist
from wastetrail.sources.tables import read_table

#: Bytes of a payload in one row.
CHUNK = 1 << 18
#: Payloads below this many bytes are stored even if another record has the same.
LEAST_REVISIT = 1000


def payload_chunks(records: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Replace ``payload`` (binary) by rows of chunk_no, chunk and is_last; an empty payload has one empty chunk."""
    last = F.greatest(F.floor((F.length("payload") - 1) / chunk), F.lit(0)).cast("int")
    others = [c for c in records.columns if c != "payload"]
    return (records.select(*others, "payload", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"), last.alias("_last"))
            .select(*others, "chunk_no", F.substring("payload", F.col("chunk_no") * chunk + 1, F.lit(chunk)).alias("chunk"),
                    (F.col("chunk_no") == F.col("_last")).alias("is_last")))


def with_revisits(records: DataFrame) -> DataFrame:
    """Add payload_bytes, payload_sha1 and refers_to: the largest record id with an equal payload.

    ``refers_to`` is null for that record itself and for payloads of under ``LEAST_REVISIT`` bytes.
    Payloads count as equal if length and SHA-256 are. Payloads don't move for this, unless the
    revisits are too many for a broadcast join.
    """
    marks = records.select("record_id", F.length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    marks = marks.where(F.col("size") >= LEAST_REVISIT)
    stored = (marks.groupBy("digest", "size").agg(F.max("record_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where("n > 1"))
    revisits = (marks.join(stored, ["digest", "size"]).where("record_id != refers_to")
                .groupBy("record_id", "size")
                .agg(F.map_from_entries(F.collect_set(F.struct("digest", "refers_to"))).alias("others")))
    # Records may share an id; the digest, which takes time, is only worked out again where it can matter.
    refers_to = F.when(F.col("others").isNotNull(), F.try_element_at("others", F.sha2("payload", 256)))
    return (records.withColumn("size", F.length("payload")).join(revisits, ["record_id", "size"], "left")
            .withColumns({"refers_to": refers_to, "payload_bytes": F.col("size").cast("long"),
                          "payload_sha1": F.sha1("payload")}).drop("size", "others"))


def _header(record_id: int, url: str | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """The WARC header of a record and the HTTP header that its block begins with."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    name = lambda i: f"<urn:record:{i}>"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {name(record_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or name(record_id), safe=string.punctuation)}",
             "Content-Type: application/http;msgtype=response",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    length = len(block) + (size if refers_to is None else 0)
    return "\r\n".join([*lines, f"Content-Length: {length}", "", block]).encode()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id, url, payload) to archives in ``folder``; return their paths and record counts.

    Equal payloads are stored once, see ``with_revisits``. ``folder`` is a URI that all executors reach.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_revisits(records.select("record_id", "url", "payload"))
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, count = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        store.create_dir(root)
        with store.open_output_stream(draft := f"{name}.{uuid.uuid4().hex}", compression=None) as out:
            for batch in batches:
                for record, url, refers_to, size, sha1, number, chunk, is_last in batch.itertuples(index=False):
                    if number == 0:
                        refers_to = None if pd.isna(refers_to) else int(refers_to)
                        member, count = zlib.compressobj(3, wbits=31), count + 1
                        out.write(member.compress(_header(record, url, size, sha1, refers_to, date)))
                    out.write(member.compress(chunk))
                    if is_last:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
        if count:
            store.move(draft, name)
            yield pd.DataFrame({"archive": [name], "records": [count]})
        else:
            store.delete_file(draft)

    chunks = payload_chunks(rows.select("record_id", "url", "refers_to", "payload_bytes", "payload_sha1", "payload"))
    return persist(chunks.mapInPandas(write, "archive string, records long"), f"{folder}-written")


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line; field names in lower case."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        field, _, value = line.decode().partition(":")
        found[field.strip().lower()] = value.strip()
    return found


def read_archives(archives: DataFrame, folder: str, payloads: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The chunks of all records of ``archives`` (column archive) in ``folder``.

    Columns: record_id, record_type, refers_to, chunk_no, chunk, is_last, and payload_bytes and
    payload_digest (SHA-1) of the payload up to this chunk's end. A revisit has one row with the
    full payload's size and digest, but no chunk. Without ``payloads`` only last chunks come back,
    without their bytes. An archive whose payload differs from its digest raises an error.
    """
    number = lambda name: int(name.rpartition(":")[2].rstrip(">"))

    def records(file) -> Iterator[tuple]:
        while line := file.readline():
            if not line.strip():
                continue
            warc = _headers(iter(file.readline, b""))
            http = _headers(iter(file.readline, b""))
            record, kind, size = number(warc["warc-record-id"]), warc["warc-type"], int(http["content-length"])
            stated = base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex()
            if kind == "revisit":
                yield record, kind, number(warc["warc-refers-to"]), 0, None, True, size, stated
                continue
            digest, done, at = hashlib.sha1(), 0, 0
            while at == 0 or done < size:
                data = file.read(min(chunk, size - done))
                if not data and size > done:
                    raise ValueError(f"record {record} ends early")
                digest.update(data)
                done += len(data)
                if payloads or done == size:
                    yield record, kind, None, at, data if payloads else None, done == size, done, digest.hexdigest()
                at += 1
            if digest.hexdigest() != stated:
                raise ValueError(f"the payload of record {record} does not match its digest")

    columns = ["record_id", "record_type", "refers_to", "chunk_no", "chunk", "is_last", "payload_bytes", "payload_digest"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["archive"]):
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                for row in records(file):
                    rows.append(row)
                    held += len(row[4] or b"") + 200
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    # One task for each archive: the list is small, the archives are not.
    return archives.repartition(max(1, archives.count()), "archive").mapInPandas(
        read, "record_id long, record_type string, refers_to long, chunk_no int, chunk binary, is_last boolean, "
              "payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and read the archives back: size, digest and kind of each record."""
    pages = read_table(spark, base_dir, "pages")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    folder = new_folder(spark, "warc")
    written = write_archives(pages.select(F.col("page_id").alias("record_id"), "url", payload.alias("payload")), folder)
    return (read_archives(written, folder, payloads=False).where("is_last")
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))
