"""Removal of passages that repeat across documents, by Rabin-Karp hashes of every word window.

Every window of ``size`` words of every document is hashed. Spark brings equal
hashes together, and a window whose words also start in a document with a smaller
``doc_id`` is removed there. The windows of a document that go are merged into maximal
intervals of words. Windows are judged on the texts as they came, not on what is left.

A row without text, or with fewer words than a window, loses nothing. A row
without ``doc_id`` neither loses words nor makes others lose any. Rows that repeat
a ``doc_id`` are judged each by its own text; they never remove words from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm.hash_exchange import PACKED, by_slice, leaders, outgoing, pack, packed_batch, unpack
from leakaudit.llm.tables import documents_of, shuffle_partitions
from leakaudit.llm.words import batches_by_size, split_words, windows

WINDOW_WORDS = 13
_KEPT = pa.schema([("doc_id", pa.int64()), ("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])


def _window_packer(size: int, n: int):
    def pack_windows(batches):
        for batch in batches_by_size(batches, "text"):
            words = split_words(batch.column("text"))
            hashes, at = windows(words.hashes(), words.first, size)
            text = words.text_of[at]
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
            marks = batch.column("mark").to_numpy(zero_copy_only=False)[text]
            places = at - words.first[text]
            late = docs > leaders(hashes, docs)
            first = ~late
            rows = list(outgoing(hashes[first], docs[first], marks[first], places[first], n))
            if late.any():  # already known to repeat a smaller document of this batch
                rows.append(pack(int(docs[late][0] % n), None, docs[late], marks[late], places[late]))
            for i in range(0, len(rows), 64):
                yield packed_batch(rows[i : i + 64])

    return pack_windows


def _repeater(n: int):
    def repeated(batches):
        """Of one slice of all hashes, the occurrences that a smaller document holds too, sliced by document."""
        found, late = [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["hashes"] is None:
                    late.append(unpack(row))
                else:
                    found.append((np.frombuffer(row["hashes"], dtype=np.uint64), *unpack(row)))
        if found:
            hashes, docs, marks, places = (np.concatenate(x) for x in zip(*found))
            found.clear()
            again = docs > leaders(hashes, docs)
            late.append((docs[again], marks[again], places[again]))
        if late:
            docs, marks, places = _in_order(late)
            yield packed_batch(list(outgoing(None, docs, marks, places, n)))

    return repeated


def _in_order(parts):
    docs, marks, places = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((places, marks, docs))
    return docs[order], marks[order], places[order].astype(np.int32)


def _per_document(batches):
    """A row for each document with the starts of its windows that go."""
    parts = [unpack(row) for batch in batches for row in batch.to_pylist()]
    if parts:
        docs, marks, places = _in_order(parts)
        begins = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1])])[: len(docs)]
        cuts = np.r_[begins, len(docs)].tolist()
        starts = [places[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(docs[begins]), pa.array(marks[begins]), pa.array(starts, pa.binary())], names=["doc_id", "mark", "starts"])


def _cutter(size: int):
    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, starts in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
                words = (text or "").encode().split()
                n, removed = len(words), []
                if starts:
                    at = np.frombuffer(starts, dtype=np.int32).astype(np.int64)
                    breaks = np.flatnonzero(np.diff(at) > size)
                    removed = list(zip(at[np.r_[0, breaks + 1]].tolist(), (at[np.r_[breaks, len(at) - 1]] + size).tolist()))
                    for begin, end in reversed(removed):
                        del words[begin:end]
                out.append({"doc_id": doc_id, "kept_text": b" ".join(words).decode(), "n_words": n, "n_removed": n - len(words), "removed": [{"begin": a, "end": b} for a, b in removed]})
            yield pa.RecordBatch.from_pylist(out, schema=_KEPT)

    return cut


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, the kept words joined by single blanks, word counts and the removed word intervals."""
    n = shuffle_partitions(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.hash("text").alias("mark"))
    packed = texts.where("doc_id IS NOT NULL").mapInArrow(_window_packer(size, n), PACKED)
    repeated = by_slice(packed, n).mapInArrow(_repeater(n), PACKED)
    per_document = by_slice(repeated, n).mapInArrow(_per_document, "doc_id long, mark int, starts binary")
    rows = texts.join(per_document, ["doc_id", "mark"], "left").select("doc_id", "text", "starts")
    return rows.mapInArrow(_cutter(size), "doc_id long, kept_text string, n_words long, n_removed long, removed array<struct<begin:long,end:long>>")


def passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's word count, words removed, and a digest of the words it keeps."""
    kept = remove_repeated_passages(documents_of(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
