"""Web archives (WARC 1.1) written and read as rows of chunks.

A payload travels as rows of (record, chunk number, data), in order, so no
task holds more than one chunk of a large record besides the row it came
from.  While chunks pass, the reader carries the digest of the payload so far.
Equal payloads are stored once; later records revisit the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_small, stored
from eventide.session import work_dir

#: Bytes of a payload in one row.
CHUNK_BYTES = 1 << 20
#: Bytes read from an archive at a time.
READ_BYTES = 1 << 18
#: Record ids are URIs of this form.
RECORD_URI = "urn:record:"

#: Characters that stand in a header as they are; others are percent-encoded.
_PLAIN = "".join(map(chr, range(0x21, 0x7F)))
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {}\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = ("file string, record long, record_type string, record_id string, uri string, "
           "refers_to string, declared_digest string, declared_bytes long, chunk long, "
           "digest string, bytes long, data binary")


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def with_revisits(pages: DataFrame, payload: str, id_column: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``_sha1`` and ``_refers_to``: the smallest id among equal
    payloads of ``min_bytes`` or more, where that is another row's."""
    sha1 = F.sha1(payload)
    firsts = stored(pages.where(F.octet_length(payload) >= min_bytes)
                    .groupBy(sha1.alias("_same")).agg(F.min(id_column).alias("_first"),
                                                      F.count("*").alias("rows"))
                    .where("rows > 1").drop("rows"), "payloads")
    return pages.withColumn("_sha1", sha1) \
        .join(broadcast_if_small(firsts), F.col("_sha1") == F.col("_same"), "left") \
        .withColumn("_refers_to", F.when(~F.col("_first").eqNullSafe(F.col(id_column)),
                                         F.col("_first"))).drop("_same", "_first")


def _header(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    http = _HTTP.format(row["bytes"])
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Record-ID: <{RECORD_URI}{'' if row['id'] is None else row['id']}>",
             f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(row['sha1']))}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}"]
    if row["uri"]:
        lines.append(f"WARC-Target-URI: {quote(row['uri'], safe=_PLAIN)}")
    if revisit:
        lines += [f"WARC-Refers-To: <{RECORD_URI}{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _write(folder: str):
    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        file, out, packer = f"{uuid.uuid4().hex}.warc.gz", None, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = store.open_output_stream(f"{path}/{file}", compression=None)
                if row["chunk"] == 0:  # each record is a gzip member of its own
                    packer = zlib.compressobj(6, wbits=31)
                    out.write(packer.compress(_header(row)))
                out.write(packer.compress(row["data"]))
                if row["last"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{file}"]})
    return archives


def write_archives(pages: DataFrame, folder: str | None = None, payload: str = "html",
                   id_column: str = "page_id", uri: str = "url", revisit_min_bytes: int = 0,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` and return the archives (``file``).

    ``folder`` may be on any store that all executors reach; by default it is
    new, below the cluster's shared folder.  Null payloads count as empty.
    White space and non-ASCII characters of an address are percent-encoded.
    Each attempt at a task writes a file of its own, and only the files
    returned count, so a task that is lost and run again repeats nothing.
    """
    folder = folder or work_dir(pages.sparkSession, "archives")
    store, path = _open(folder)
    store.create_dir(path)
    rows = pages.select(F.col(id_column).alias("id"), F.col(uri).cast("string").alias("uri"),
                        F.coalesce(payload, F.lit("")).cast("binary").alias("payload"))
    rows = with_revisits(rows, "payload", "id", revisit_min_bytes) \
        .withColumn("bytes", F.octet_length("payload").cast("long")) \
        .withColumn("chunks", F.when(F.col("_refers_to").isNotNull(), 1).otherwise(
            F.greatest(F.ceil(F.col("bytes") / chunk_bytes), F.lit(1))).cast("int"))
    chunk: Column = F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    rows = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))) \
        .select("id", "uri", F.col("_sha1").alias("sha1"), F.col("_refers_to").alias("refers_to"),
                "bytes", "chunk", (F.col("chunk") == F.col("chunks") - 1).alias("last"),
                F.when(F.col("_refers_to").isNotNull(), F.lit(b"")).otherwise(chunk).alias("data"))
    return stored(rows.mapInArrow(_write(folder), "file string"), "archive-list")


def _members(source) -> Iterator[Iterator[bytes]]:
    """The gzip members of a file, each as a stream of parts."""
    rest = source.read(READ_BYTES)

    def parts() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(wbits=31)
        while not unpacker.eof:
            data = unpacker.decompress(unpacker.unconsumed_tail or rest, READ_BYTES)
            if not unpacker.unconsumed_tail:
                rest = unpacker.unused_data if unpacker.eof else source.read(READ_BYTES)
                if not rest and not unpacker.eof and not data:
                    raise EOFError("an archive ends inside a record")
            elif unpacker.eof:
                rest = unpacker.unused_data
            yield data
        rest = rest or source.read(READ_BYTES)

    while rest:
        member = parts()
        yield member
        for _ in member:
            pass


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _records(source, chunk_bytes: int) -> Iterator[dict]:
    """The records of one archive as rows of chunks."""
    for number, member in enumerate(_members(source)):
        held = b""
        heads = []
        for _ in range(2):  # the record's header, then that of the response in it
            while b"\r\n\r\n" not in held:
                held += next(member)
            head, _, held = held.partition(b"\r\n\r\n")
            heads.append((head, _headers(head)))
        record, http = heads[0][1], heads[1][1]
        ident = lambda name: record.get(name, "").strip("<>").removeprefix(RECORD_URI) or None
        left = int(record["content-length"]) - len(heads[1][0]) - 4
        row = {"record": number, "record_type": record["warc-type"],
               "record_id": ident("warc-record-id"), "uri": record.get("warc-target-uri"),
               "refers_to": ident("warc-refers-to"),
               "declared_digest": record["warc-payload-digest"].removeprefix("sha1:"),
               "declared_bytes": int(http["content-length"])}
        digest, size, chunk = hashlib.sha1(), 0, 0
        while left or not chunk:
            while len(held) < min(left, chunk_bytes):
                held += next(member)
            data, held = held[:min(left, chunk_bytes)], held[min(left, chunk_bytes):]
            digest.update(data)
            size, left = size + len(data), left - len(data)
            yield row | {"chunk": chunk, "digest": _base32(digest.digest()), "bytes": size,
                         "data": data}
            chunk += 1


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES,
                  with_data: bool = True) -> DataFrame:
    """The chunks of every record in the archives that ``archives`` lists.

    ``digest`` (SHA-1 in base 32) and ``bytes`` cover the payload up to the end
    of each chunk; the declared ones are what the record's headers say of the
    whole payload, which a revisit doesn't hold itself.  ``data`` is null when
    ``with_data`` is false.
    """
    schema = archives.sparkSession.createDataFrame([], _CHUNKS).schema
    names = schema.fieldNames()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                store, path = _open(file)
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for row in _records(source, chunk_bytes):
                        size += len(row["data"])
                        rows.append(row | {"file": file} | ({} if with_data else {"data": None}))
                        if size >= 8 * CHUNK_BYTES or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, _arrow(names))
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _arrow(names))

    count = max(1, archives.count())
    return archives.repartition(count, "file").mapInArrow(chunks, _CHUNKS)


def _arrow(names: list[str]) -> pa.Schema:
    numbers = {"record", "declared_bytes", "chunk", "bytes"}
    return pa.schema([(n, pa.int64() if n in numbers else pa.binary() if n == "data" else pa.string())
                      for n in names])


def records(chunks: DataFrame) -> DataFrame:
    """One row per record from its chunks: its headers, and the digest and
    bytes of the whole payload, its own or the one it revisits."""
    own = F.col("record_type") == "response"
    whole = chunks.groupBy("file", "record").agg(F.max_by(F.struct(
        "record_type", "record_id", "uri", "refers_to",
        F.when(own, F.col("bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(own, F.col("digest")).otherwise(F.col("declared_digest")).alias("payload_digest")),
        "chunk").alias("r"))
    return whole.select("r.*")
