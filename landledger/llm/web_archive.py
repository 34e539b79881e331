"""Write and read Zstandard-compressed WARC archives with Spark.

An archive starts with a skippable frame that holds the dictionary of its
other frames; each of those is one record. Every task writes archives of
bounded size and takes the dictionary of each from its first pages. Spark's text writer commits
the files, so a lost task leaves nothing half-written; the line feed it puts
after each archive is the content of a one-byte skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_BYTES = 65_536
_LINE_FEED_FRAME = (0x184D2A50).to_bytes(4, "little") + (1).to_bytes(4, "little")


def _record(page_id, url, payload: bytes, digest: str, first, written: str) -> bytes:
    """One WARC record; a revisit refers to the page that holds the payload and has none itself."""
    revisit = first is not None
    body = b"" if revisit else payload
    head = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {written}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, archive_bytes: int = 32_000_000) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` below ``path``.

    A null html is an empty payload. Of pages with equal payloads of at least ``min_revisit_bytes``, the smallest
    ``page_id`` is stored and the others refer to it. Repeated rows of that page are stored again. An archive closes when it
    has ``archive_bytes``, so that one task can read it.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        coder, out, size = None, [], 0
        for batch in batches:
            payloads = [h.encode("utf-8", "surrogatepass") for h in batch["html"]]
            for i, (page_id, url, payload, first) in enumerate(zip(batch["page_id"], batch["url"], payloads, batch["first"], strict=True)):
                if coder is None:
                    sample = b"".join(p[:4096] for p in payloads[i:i + DICTIONARY_BYTES // 4096]) or b"<!DOCTYPE html>"
                    coder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_checksum=True)
                    out.append(DICTIONARY_MAGIC.to_bytes(4, "little") + len(sample).to_bytes(4, "little") + sample)
                out.append(coder.compress(_record(page_id or None, url, payload, payload_digest(payload), first or None, written)))
                size += len(out[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"value": [b"".join(out) + _LINE_FEED_FRAME]})
                    coder, out, size = None, [], 0
        if out:
            yield pd.DataFrame({"value": [b"".join(out) + _LINE_FEED_FRAME]})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("n")).filter(F.col("n") >= min_revisit_bytes).distinct()
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("k")).filter("k > 1").drop("k")
    revisits = digests.join(firsts, "digest").filter(~F.col("page_id").eqNullSafe(F.col("first"))).select(F.col("page_id").alias("again"), F.col("digest").alias("of"), "first")
    marked = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("again")) & (F.sha1("html") == F.col("of")), "left")
    texts = marked.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("first").cast("string").alias("first"))
    texts.mapInPandas(write, "value binary").select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame at ``at`` ends, by the lengths in its headers."""
    import zstandard

    magic = int.from_bytes(data[at:at + 4], "little")
    if magic in SKIPPABLE_MAGICS:
        end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
    else:
        end, last = at + zstandard.frame_header_size(data[at:at + 18]), False
        while not last:
            block = int.from_bytes(data[end:end + 3], "little")
            last, size = bool(block & 1), 1 if (block >> 1) & 3 == 1 else block >> 3
            end += 3 + size
        end += 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
    if end > len(data):
        raise ValueError("the archive ends inside a frame")
    return end


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and payload of one record, without HTTP headers that a crawler stored with it."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "content-length"} - set(headers)
    if not found or not version.startswith("WARC/") or missing or rest[-4:] != b"\r\n\r\n" or str(len(rest) - 4) != headers["content-length"]:
        raise ValueError("a record's headers or length are wrong")
    body = rest[:-4]
    if headers.get("content-type", "").startswith("application/http"):
        body = body.partition(b"\r\n\r\n")[2]
    digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "response" and digest.startswith("sha1:") and digest[5:] != payload_digest(body):
        raise ValueError("a payload does not match its digest")
    return headers, body


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of each record of one archive; a broken record raises ``ValueError``."""
    import zstandard

    data, at = memoryview(archive), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(data):
        try:
            end, magic = _frame_end(data, at), int.from_bytes(data[at:at + 4], "little")
            if magic == DICTIONARY_MAGIC and at == 0:
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8:end]), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            elif magic not in SKIPPABLE_MAGICS:
                yield _parse(decoder.decompressobj().decompress(data[at:end]))
        except zstandard.ZstdError as error:
            raise ValueError("a frame cannot be decompressed") from error
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``,
    ``payload`` (null in revisits) and ``record_id``.

    Page ids are null in records that other programs wrote. A revisit's size is null unless its headers tell it.
    """
    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", name or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload", "record_id"]
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for h, body in read_records(archive):
                    revisit = h["warc-type"] == "revisit"
                    size = h.get("warc-payload-length") or (None if revisit else len(body))
                    rows.append((page(h["warc-record-id"]), None if size is None else int(size), h.get("warc-payload-digest", "sha1:" + payload_digest(body)).partition(":")[2],
                                 h["warc-type"], page(h.get("warc-refers-to")), h.get("warc-target-uri"), None if revisit else body, h["warc-record-id"]))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary, record_id string"))
