"""Token ids as files of length-delimited binary records, with an offset index.

A record is::

    length of the payload          unsigned 32-bit
    masked CRC-32 of those 4 bytes unsigned 32-bit
    payload
    masked CRC-32 of the payload   unsigned 32-bit
    line feed

all little-endian. The payload is the document's id (signed 64-bit), one byte
that is 1 if there is an id, one byte with the number of bytes per token id (2
or 4), and the token ids. A mask keeps a checksum of data that holds checksums
from degenerating. Files are written by Spark's own committed writer, so a task
that is repeated on another executor leaves no partial file, and any file
system that Spark knows will do. Documents lie in ascending order of their ids
over the files in order of name.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.tokens import text_tokenizer, read_spec
from ledgerlake.llm.words import text_slices
from ledgerlake.session import scratch_path

TEXT_BYTES_PER_FILE = 32 << 20  # a file must fit in memory when it is read back
_HEAD, _PAYLOAD = struct.Struct("<II"), struct.Struct("<qBB")


def masked_crc(data: bytes) -> int:
    """CRC-32 turned right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def pack_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without its line feed; ids are stored in the width of their type (16 or 32 bits)."""
    payload = _PAYLOAD.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
    length = struct.pack("<I", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def unpack_record(data: bytes | memoryview, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The record at a position: document id, token ids as 32-bit integers, and where the next record begins."""
    length, crc = _HEAD.unpack_from(data, at)
    if masked_crc(data[at : at + 4]) != crc:
        raise ValueError(f"damaged record length at byte {at}")
    payload = data[at + 8 : at + 8 + length]
    if masked_crc(payload) != struct.unpack_from("<I", data, at + 8 + length)[0]:
        raise ValueError(f"damaged record at byte {at}")
    doc_id, known, width = _PAYLOAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD.size).astype("<u4")
    return doc_id if known else None, ids, at + 8 + length + 5


def unpack_records(data: bytes) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Each record of a file: its offset, document id and token ids."""
    view, at = memoryview(data), 0
    while at < len(view):
        start = at
        doc_id, ids, at = unpack_record(view, at)
        yield start, doc_id, ids


def write_records(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode every document's whole text, add the end id, and write the records to ``folder``/records in ascending order of doc_id."""
    spec = read_spec(tokenizer_file)

    def run(batches):
        tokenizer = text_tokenizer(spec)
        width = "<u2" if max(tokenizer.largest_id, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            for rows in text_slices(batch.column("text")):
                found = []
                for doc_id, text in zip(*(batch.column(x)[rows].to_pylist() for x in ("doc_id", "text"))):
                    ids = np.append(np.frombuffer(tokenizer.encode(text or ""), "<u4"), np.uint32(end_id))
                    found.append(pack_record(doc_id, ids.astype(width)))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(-(-size // TEXT_BYTES_PER_FILE) or 1, "doc_id").sortWithinPartitions("doc_id")
    # The text writer puts out a string's bytes as they are, and a line feed after each.
    ordered.mapInArrow(run, "record binary").selectExpr("cast(record as string) value").write.text(f"{folder}/records")


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back, check every record, and write where each lies to ``folder``/index, a Parquet table that is returned.

    Columns: path, offset (of the record in its file), doc_id, n_tokens, ids_crc32
    (of the ids as 32-bit integers) and start (token ids of all documents before).
    """

    def run(batches):
        names = ["path", "offset", "doc_id", "n_tokens", "ids_crc32"]
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = [(path.as_py(), at, doc_id, len(ids), zlib.crc32(ids.tobytes())) for at, doc_id, ids in unpack_records(content.as_buffer())]
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.string(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records").select("path", "content")
    found = stored(files.mapInArrow(run, "path string, offset long, doc_id long, n_tokens long, ids_crc32 long"), "record-index")
    # One row for each file goes through the ordered windows, then one for each of its records.
    files = found.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum("n_tokens").over(Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    index = found.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, "path").select(
        "path", "offset", "doc_id", "n_tokens", "ids_crc32", (F.col("before") + F.col("inside")).alias("start")
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """The token ids of the records that an index names by path and offset; each file is read once."""

    def run(files, wanted):
        import pandas as pd

        content = files["content"].iloc[0] if len(files) else b""
        got = [(*unpack_record(content, int(at))[:2],) for at in (wanted["offset"] if len(files) else [])]
        return pd.DataFrame({"doc_id": pd.array([d for d, _ in got], "Int64"), "ids": [x.tolist() for _, x in got]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records").select("path", "content")
    return files.groupBy("path").cogroup(index.select("path", "offset").groupBy("path")).applyInPandas(run, "doc_id long, ids array<long>")


def record_round_trip(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write a table's records to a new folder beside the checkpoints and index what the files hold.

    A null text counts as empty (its record has the end id alone), documents
    without id come first, repeated rows have a record each, and an empty table
    gives no rows.
    """
    folder = scratch_path(docs.sparkSession, "token-records")
    write_records(docs, tokenizer_file, end_id, folder)
    return index_records(docs.sparkSession, folder)
