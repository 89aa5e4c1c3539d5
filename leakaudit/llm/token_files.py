"""Token-id files of independent zstandard frames, written and read by Spark.

A file holds, in ascending ``doc_id`` order:

* one zstandard frame for each document: its token ids as little-endian unsigned
  integers of ``width`` bytes. Each frame carries its own content checksum.
* a skippable frame with the magic number 0x184D2A50 that holds ``width``, the number of
  documents and their 64-bit ids (the smallest 64-bit integer stands for NULL);
* the seek table of the zstandard seekable format: a skippable frame with the compressed
  and decompressed size of every frame before it, a footer and the closing magic number.

A reader finds a document's frame from the last two parts and decompresses no other one.
Every zstandard tool can read the whole file. Spark's own writer commits the files, so a
failed or repeated task leaves no partial file, and any file system that Spark knows will do.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of, settled
from leakaudit.llm.token_ids import default_tokenizer, encoder
from leakaudit.llm.words import batches_by_size
from leakaudit.session import fresh_dir

END_OF_DOCUMENT = 2
_INDEX_MAGIC, _TABLE_MAGIC = 0x184D2A50, 0x184D2A5E
_CLOSING = struct.pack("<I", 0x8F92EAB1)  # magic number that ends every seekable file
_NO_ID = -(2**63)


class TokenFile:
    """One token file in memory; decompresses only the documents it is asked for."""

    def __init__(self, content: bytes):
        if content[-4:] != _CLOSING:
            raise ValueError("not a seekable zstandard file")
        frames = struct.unpack_from("<I", content, len(content) - 9)[0]
        table = np.frombuffer(content, dtype="<u4", count=2 * frames, offset=len(content) - 9 - 8 * frames).reshape(-1, 2)
        self.content = content
        self.ends = np.cumsum(table[:, 0], dtype=np.int64)
        index = int(self.ends[-2]) if frames > 1 else 0
        self.width, count = struct.unpack_from("<IQ", content, index + 8)
        self.doc_ids = np.frombuffer(content, dtype="<i8", count=count, offset=index + 20)
        self.lengths = table[:count, 1].astype(np.int64) // self.width
        self._reader = zstandard.ZstdDecompressor()

    def ids(self, place: int) -> np.ndarray:
        """The token ids of the document at a place; a damaged frame raises an error."""
        begin = int(self.ends[place - 1]) if place else 0
        raw = self._reader.decompress(self.content[begin : int(self.ends[place])])
        return np.frombuffer(raw, dtype=f"<u{self.width}").astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        place = int(np.searchsorted(self.doc_ids, doc_id))
        return self.ids(place) if place < len(self.doc_ids) and self.doc_ids[place] == doc_id else None


def _file_builder(tokenizer: str, end_id: int, level: int):
    def build(batches):
        coder, frames, table, doc_ids = encoder(tokenizer), [], [], []
        width = 2 if coder.tokenizer.get_vocab_size() <= 2**16 else 4
        writer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        closing = struct.pack("<I", end_id)
        for batch in batches_by_size(batches, "text", 2 << 20):
            for ids in coder.encode_column(batch.column("text")):
                raw = np.frombuffer(ids + closing, dtype="<u4").astype(f"<u{width}").tobytes()
                frames.append(writer.compress(raw))
                table += len(frames[-1]), len(raw)
            doc_ids.append(batch.column("doc_id").fill_null(_NO_ID).to_numpy())
        if not frames:
            return
        known = np.concatenate(doc_ids).astype("<i8")
        index = struct.pack("<IQ", width, len(known)) + known.tobytes()
        frames.append(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
        table += len(frames[-1]), 0
        seek = np.array(table, dtype="<u4").tobytes() + struct.pack("<IB", len(frames), 0)
        frames.append(struct.pack("<II", _TABLE_MAGIC, len(seek) + 4) + seek)
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["value"])

    return build


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT, level: int = 1) -> None:
    """Encode every whole text (NULL: empty), add ``end_id`` and write files that follow each other by ``doc_id``.

    Rows that repeat a ``doc_id`` stand next to each other, by text. A file holds one
    partition of the session's range shuffle, which must fit in a task's memory.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer ends each row, here a whole file, with the format's closing magic number.
    files = ordered.mapInArrow(_file_builder(tokenizer, end_id, level), "value binary").select(F.col("value").cast("string"))
    files.write.option("encoding", "ISO-8859-1").option("lineSep", _CLOSING.decode("latin-1")).text(path)


def _summaries(batches):
    names = ["path", "doc_id", "begin", "n_tokens", "ids_crc32"]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            file = TokenFile(content.as_py())
            sums = [zlib.crc32(file.ids(i)) for i in range(len(file.doc_ids))]
            begins = np.cumsum(file.lengths) - file.lengths
            doc_ids = pa.array(file.doc_ids, mask=file.doc_ids == _NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(sums)), doc_ids, pa.array(begins), pa.array(file.lengths), pa.array(sums, pa.int64())], names=names)


def summarize_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files back: for each document the ids before it, its number of ids and their checksum."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = settled(files.mapInArrow(_summaries, "path string, doc_id long, begin long, n_tokens long, ids_crc32 long"), "token-file-rows")
    by_file = rows.groupBy("path").agg(F.sum("n_tokens").alias("ids"), F.min(F.coalesce("doc_id", F.lit(_NO_ID))).alias("least"))
    before = F.sum("ids").over(Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_file.select("path", F.coalesce(before, F.lit(0)).alias("offset"))  # one row for each file
    return rows.join(offsets, "path").select("doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and return what reading them back gives."""
    path = fresh_dir(spark, "token-files")
    write_token_files(documents_of(spark, source_dir), path, default_tokenizer())
    return summarize_token_files(spark, path)
