"""Legacy web archives (ARC) and their conversion to WARC files, which are written and read with Spark.

An ARC file starts with a version block that names the fields of its record lines: version 1 has five,
version 2 has ten. A record is its line, as many bytes as the line's last field says, and a line feed.
Every field but the URL is free of spaces, so lines are split from the right.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import flat

FIELDS = {1: b"URL IP-address Archive-date Content-type Archive-length",
          2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
RECORD = "name string, record_id string, uri string, date string, head binary, payload binary, payload_bytes bigint, payload_digest string"
END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of every record of an ARC archive, after its version block."""
    at, names = 0, [f.decode() for f in FIELDS[1].split(b" ")]
    while at < len(content):
        end = content.index(b"\n", at)
        line = content[at:end].rstrip(b"\r")
        if not line:  # some writers leave more than one line feed
            at = end + 1
            continue
        if line.startswith(b"filedesc:"):
            size = int(line.rsplit(b" ", 1)[1])
            about = content[end + 1:end + 1 + size].split(b"\n")
            version = int(about[0].split(b" ")[0])
            if version not in FIELDS:
                raise ValueError(f"ARC version {version} is unknown")
            names = [f.decode() for f in FIELDS[version].split(b" ")]
        else:
            fields = dict(zip(names, line.decode("utf-8", "replace").rsplit(" ", len(names) - 1), strict=True))
            size = int(fields["Archive-length"])
            if end + 1 + size > len(content):
                raise ValueError("an ARC record is shorter than its declared length")
            yield fields, content[end + 1:end + 1 + size]
        at = end + 1 + size + 1


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def convert(archives: DataFrame) -> DataFrame:
    """Turn ARC archives (column `content`) into the fields of WARC records, one row per ARC record.

    The record id is made from the record's line and digest, so that a repeated run gives the same ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split(" ")[0] for f in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in arc_records(content.as_py()):
                    cut = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
                    head, payload = block[:cut], block[cut:]
                    date = fields["Archive-date"].ljust(14, "0")
                    name, sha = fields.get("Filename", "-"), digest(payload)
                    made = uuid.uuid5(uuid.NAMESPACE_URL, " ".join([fields["URL"], date, name, sha]))
                    stamp = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
                    rows.append((name, f"<urn:uuid:{made}>", fields["URL"], stamp, head, payload, len(payload), sha))
                if rows:
                    kinds = [pa.string()] * 4 + [pa.binary()] * 2 + [pa.int64(), pa.string()]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return archives.select("content").mapInArrow(run, RECORD)


def mark_revisits(records: DataFrame, order: str = "name", least_bytes: int = 0) -> DataFrame:
    """Add `first_name` and `first_id`: the record that one with an equal payload revisits, else NULL.

    Of equal payloads of at least `least_bytes`, the record that comes first by the SQL expression `order` stays;
    records that are equal in it stay too.
    """
    keyed = records.withColumn("place", F.expr(order))
    first = (keyed.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
             .agg(F.count("*").alias("times"), F.min(F.struct(F.col("place").isNull(), "place", "name", "record_id")).alias("first"))
             .where("times > 1").drop("times"))
    later = ~F.col("place").eqNullSafe(F.col("first.place"))
    return (keyed.join(first, ["payload_digest", "payload_bytes"], "left")
            .withColumn("first_name", F.when(later & F.col("first").isNotNull(), F.col("first.name")))
            .withColumn("first_id", F.when(F.col("first_name").isNotNull(), F.col("first.record_id")))
            .drop("place", "first"))


def write_warc(records: DataFrame, folder: str, records_per_file: int = 5000) -> None:
    """Write marked records as compressed WARC files. A revisit keeps its HTTP head and leaves out the payload.

    Archive names are kept in the extension fields `Name` and `Refers-To-Name`.
    """
    revisit = F.col("first_id").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"), F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("Name: "), "name"), F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT}")),
        F.concat(F.lit("WARC-Refers-To: "), "first_id"), F.concat(F.lit("Refers-To-Name: "), "first_name"),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    # The text writer puts out the bytes as they are; its line end is the end of a WARC record.
    text = F.concat(F.concat(header, F.lit(END)).cast("binary"), block).cast("string")
    (records.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record of a WARC stream."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record must start here, not {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read compressed WARC files: name, uri, record_type, refers_to_name, payload, payload_bytes and payload_digest.

    The size and digest of a response are taken from its payload. A revisit has no payload; its digest comes
    from its record header and its size from its HTTP head.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for fields, block in warc_records(gzip.open(io.BytesIO(content.as_py()))):
                    cut = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
                    payload, full = block[cut:], fields["warc-type"] != "revisit"
                    sizes = [int(x.split(b":")[1]) for x in block[:cut].split(b"\r\n") if x.lower().startswith(b"content-length:")]
                    rows.append((fields.get("name"), fields.get("warc-target-uri"), fields["warc-type"], fields.get("refers-to-name"),
                                 payload if full else None, len(payload) if full or not sizes else sizes[0],
                                 digest(payload) if full else fields["warc-payload-digest"].removeprefix("sha1:")))
                    held += len(payload)
                    if held > flat.BLOCK_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    kinds = {"name": pa.string(), "uri": pa.string(), "record_type": pa.string(), "refers_to_name": pa.string(),
             "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        run, "name string, uri string, record_type string, refers_to_name string, payload binary, payload_bytes bigint, payload_digest string")
