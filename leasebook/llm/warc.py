"""Writing and reading WARC archives, and joining their records into captures.

A record table has the columns of ``RECORD``. ``payload`` is what the server sent or the
record's own content, without the HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GAP = b"\r\n\r\n"  # ends a header, and follows every record
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = """type string, record_id string, target_uri string, date string, page_id string, concurrent_to string,
refers_to string, payload_digest string, content_type string, http_header string, payload binary"""
HEADERS = {
    "type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "page_id": "WARC-Page-ID", "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type",
}


def with_revisits(responses: DataFrame, order: str, min_bytes: int = 1000) -> DataFrame:
    """Turn responses whose payload another one has into revisits without payload.

    Of equal payloads of ``min_bytes`` or more, the record with the largest ``order`` stays a
    response; smaller payloads all stay. Adds ``payload_digest`` (SHA-1, hex). Only digests
    are grouped, and a payload that very many records share is reduced before the shuffle.
    """
    digested = responses.withColumn("payload_digest", F.sha1("payload"))
    latest = (digested.where(F.octet_length("payload") >= min_bytes).groupBy("payload_digest")
              .agg(F.max(F.struct(order, "record_id")).alias("latest"), F.count("*").alias("n")).where("n > 1"))
    revisits = (digested.where(F.octet_length("payload") >= min_bytes).select("record_id", "payload_digest")
                .join(latest, "payload_digest").select("record_id", F.col("latest.record_id").alias("original"))
                .where("record_id <> original").distinct())
    again = F.col("original").isNotNull()
    return digested.join(revisits, "record_id", "left").withColumns({
        "type": F.when(again, "revisit").otherwise(F.col("type")), "refers_to": F.col("original"),
        "payload": F.when(again, F.lit(b"")).otherwise(F.col("payload"))}).drop("original")


def write_archives(records: DataFrame, path: str, records_per_file: int = 100_000) -> None:
    """Write records to gzip-compressed WARC 1.1 files under ``path``.

    Null columns give no header line, a null payload is empty, and line breaks inside header
    values become blanks.
    """
    value = {c: F.regexp_replace(F.col(c).cast("string"), r"[\r\n]+", " ") for c in HEADERS}
    for c in ("record_id", "concurrent_to", "refers_to"):
        value[c] = F.concat(F.lit("<"), value[c], F.lit(">"))
    value["payload_digest"] = F.concat(F.lit("sha1:"), value["payload_digest"])
    http = F.coalesce(F.concat("http_header", F.lit(GAP.decode())), F.lit(""))
    content = F.concat(F.encode(http, "UTF-8"), F.coalesce("payload", F.lit(b"")))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value[c]) for c, name in HEADERS.items()],
                       F.when(F.col("type") == "revisit", F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
                       F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")))
    record = F.concat(F.encode(F.concat(head, F.lit(GAP.decode())), "UTF-8"), content)
    (records.select(record.cast("string").alias("value")).write
     .option("lineSep", GAP.decode()).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def hex_digest(value: str | None) -> str | None:
    """A ``sha1:`` header value as lower-case hex; archives write it in base 32 or in hex."""
    digest = (value or "").removeprefix("sha1:")
    return (base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()) or None


def parsed_record(head: bytes, content: bytes) -> dict:
    fields: dict[str, str] = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, text = line.decode("utf-8", "replace").partition(":")
        name = name.strip().lower()
        fields[name] = " ".join(filter(None, (fields.get(name), text.strip())))
    row = {c: fields.get(name.lower()) for c, name in HEADERS.items()}
    for c in ("record_id", "concurrent_to", "refers_to"):
        row[c] = row[c] and row[c].replace("<", "").replace(">", "")
    row["payload_digest"] = hex_digest(row["payload_digest"])
    http, payload = None, content
    if (row["content_type"] or "").startswith("application/http"):
        http, _, payload = content.partition(GAP)
        http = http.decode("utf-8", "replace")
    return row | {"http_header": http, "payload": payload, "payload_bytes": len(payload),
                  "payload_sha1": hashlib.sha1(payload).hexdigest()}


def parsed_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Records of one archive, given as the chunks between every two line breaks in a row.

    Where a record ends follows from its length alone, as its content may hold any bytes.
    """
    head, parts, size, length = None, [], 0, 0
    for chunk in chunks:
        if head is not None:
            parts.append(chunk)
            size += len(chunk) + len(GAP) * (len(parts) > 1)
            if size < length:
                continue
            content = GAP.join(parts)
            yield parsed_record(head, content[:length])
            head, chunk = None, content[length:]
        chunk = chunk.lstrip(b"\r\n")
        if chunk:
            head, parts, size = chunk, [], 0
            length = next((int(line[15:]) for line in chunk.split(b"\r\n") if line.lower().startswith(b"content-length:")), 0)
    if head is not None:
        yield parsed_record(head, GAP.join(parts))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all gzip-compressed WARC files under ``path``, in any store that Spark reads.

    Adds ``payload_bytes`` and ``payload_sha1``, computed from the payload. Files are streamed,
    one task each; an archive cut off in a record gives that record as far as it goes. A file
    that Spark splits, being uncompressed, is refused.
    """
    chunks = (spark.read.option("lineSep", GAP.decode()).text(path)
              .select(F.col("value").cast("binary").alias("chunk"), F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("start")))
    schema = f"{RECORD}, payload_bytes long, payload_sha1 string"
    types = {"payload": pa.binary(), "payload_bytes": pa.int64()}

    columns = T.StructType.fromDDL(schema).names

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], types.get(c, pa.string())) for c in columns], names=columns)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_files() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                for chunk, file, start in zip(batch["chunk"], batch["file"], batch["start"]):
                    if start.as_py():
                        raise ValueError(f"compress this archive with gzip, it can't be read in parts: {file}")
                    yield file.as_py(), chunk.as_py()

        rows, held = [], 0
        for _, chunks_of_file in groupby(of_files(), key=lambda pair: pair[0]):
            for row in parsed_records(chunk for _, chunk in chunks_of_file):
                rows.append(row)
                held += row["payload_bytes"] + 500
                if held > 16 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return chunks.mapInArrow(parse, schema)


def assembled_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, and the ``others`` recorded with it.

    Requests and metadata belong to the response that they name as concurrent, or that names
    them. ``response`` (a response or revisit) is null where the archive has none; such records
    form a capture of their own. Copies of a record, equal in id, count once.
    """
    records = records.dropDuplicates(["record_id"])
    row = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    answers = records.where(F.col("type").isin("response", "revisit"))
    others = records.where(F.col("type").isin("request", "metadata"))
    named = lambda df, a, b: df.select(F.col("record_id").alias(a), F.explode(F.split("concurrent_to", " ")).alias(b))
    links = named(others, "other_id", "capture").unionByName(named(answers, "capture", "other_id")).distinct()
    grouped = (others.select("record_id", row.alias("other")).join(links, F.col("record_id") == F.col("other_id"), "left")
               .groupBy(F.coalesce("capture", "record_id").alias("capture")).agg(F.collect_list("other").alias("others")))
    return (answers.select(F.col("record_id").alias("capture"), row.alias("response")).join(grouped, "capture", "full")
            .select("capture", "response", F.coalesce("others", F.array()).alias("others")))
