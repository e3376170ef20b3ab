"""Web archives: WARC records in Zstandard frames, written and read by Spark.

An archive starts with a skippable frame that holds a dictionary, trained on the
archive's own first records, and has one Zstandard frame for each record.
Records whose payload another record has already are ``revisit`` records: they
keep the headers and refer to the ``response`` that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

FRAME = (0xFD2FB528).to_bytes(4, "little")
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY = (0x184D2A5D).to_bytes(4, "little")
#: An empty skippable frame. Spark's text writer puts it after every record, where readers pass over it.
BETWEEN = "P*M\x18\0\0\0\0"
SAMPLE_RECORDS = 256
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 32 << 10
READ_BYTES = 16 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

RECORD = """archive string, offset long, record_id string, record_type string, target_uri string, refers_to string,
            payload_bytes long, payload_digest string, payload binary, error string"""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record with the HTTP response that delivered ``payload``; with ``refers_to`` it leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": REVISIT if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they are too few or too small to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive, the dictionary first."""
    first: list[bytes] = []
    size = 0
    for r in islice(records, SAMPLE_RECORDS):
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    learned = _trained(first)
    if learned is not None:
        content = zstandard.ZstdCompressor().compress(learned.as_bytes())
        yield DICTIONARY + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(dict_data=learned, write_checksum=True)
    for r in chain(first, records):
        yield compressor.compress(r)


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write one archive per partition to the new folder ``path``.

    ``pages`` has ``record_id``, ``url``, ``payload`` (binary) and ``refers_to``, the
    id of the record with the same payload or null.  Each archive holds what one
    task read, so its size follows the session's partition size.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (record(r["record_id"], r["url"], r["payload"], r["refers_to"], date) for r in rows)
        for frame in archive_frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    rows = pages.select("record_id", "url", "payload", "refers_to").mapInArrow(frames, "frame binary")
    text = rows.select(F.col("frame").cast("string"))
    text.write.option("lineSep", BETWEEN).option("maxRecordsPerFile", 0).option("compression", "none").text(path)


def archived_frames(data: bytes) -> Iterator[tuple[int, bytes | None, str | None]]:
    """Offset, content and fault of every frame of an archive.

    After a damaged frame, reading goes on at the next place that looks like one.
    """
    view, at = memoryview(data), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic in SKIPPABLE and at + 8 <= len(data):
            start, size = at + 8, int.from_bytes(view[at + 4:at + 8], "little")
            if at == 0 and view[:4] == DICTIONARY:
                content = bytes(view[start:start + size])
                if content[:4] == FRAME:
                    content = zstandard.ZstdDecompressor().decompress(content, max_output_size=1 << 27)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at = start + size
            continue
        frame, out, end = decompressor.decompressobj(), [], at
        try:
            while not frame.eof and end < len(data):
                out.append(frame.decompress(view[end:end + READ_BYTES]))
                end = min(end + READ_BYTES, len(data))
            fault = None if frame.eof else "the frame is cut off"
        except zstandard.ZstdError as e:
            fault = f"the frame is damaged: {e}"
        if fault:
            yield at, None, fault
            following = data.find(FRAME, at + 1)
            at = following if following != -1 else len(data)
        else:
            yield at, b"".join(out), None
            at = end - len(frame.unused_data)


def parsed_record(content: bytes) -> dict:
    """The fields of one record; ``error`` says which rule a faulty one breaks."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    row = {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    length = headers.get("content-length", "")
    missing = [k for k in REQUIRED if not headers.get(k)]
    if not found or not version.startswith("WARC/1."):
        return row | {"error": "no WARC header"}
    if missing:
        return row | {"error": f"missing {', '.join(missing)}"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"error": f"the block has {len(rest) - 4} bytes, the header says {length}"}
    block = rest[:-4]
    if not headers.get("content-type", "").startswith("application/http"):
        return row | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = next((x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), b"")
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(stated) if stated.isdigit() else None}
    row |= {"payload": payload, "payload_bytes": len(payload)}
    if stated.isdigit() and int(stated) != len(payload):
        return row | {"error": f"the payload has {len(payload)} bytes, its header says {int(stated)}"}
    digest = payload_digest(payload)
    if row["payload_digest"] not in (None, digest):
        return row | {"error": "the payload does not have the digest in the header"}
    return row | {"payload_digest": digest}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives under ``path``.

    Frames and records that break the format are rows too: ``error`` says what is
    wrong with them and is null for sound ones.  Revisits have no payload;
    ``payload_bytes`` and ``payload_digest`` are those of the response they refer
    to.  An archive is read by one task and has to fit its memory.
    """
    names = ["archive", "offset", "record_id", "record_type", "target_uri", "refers_to", "payload_bytes",
             "payload_digest", "payload", "error"]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                found = archived_frames(content.as_py())
                while part := list(islice(found, 500)):
                    rows = [{"archive": archive.as_py(), "offset": at}
                            | (parsed_record(data) if fault is None else {"error": fault}) for at, data, fault in part]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORD)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with the record that each refers to.

    ``pages`` has ``page_id``, ``url`` and ``payload``.  Among pages with equal
    payloads of at least ``least_bytes`` bytes, that with the largest id keeps the
    payload, and the others refer to it.  Rows that share this id all keep it.
    """
    digests = pages.filter(F.octet_length("payload") >= least_bytes).select(F.sha1("payload").alias("digest"), "page_id")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    shared = stored(shared.drop("n"), "shared-payloads")
    joined = pages.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left")
    other = F.when(F.col("page_id").eqNullSafe(F.col("holder")), None).otherwise(F.col("holder"))
    return joined.select("page_id", "url", "payload", other.alias("refers_to"))
