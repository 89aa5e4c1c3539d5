"""Ranked lexical search of all documents for a set of items, run in reverse.

Usually a query runs through an index of the documents. Here the items are few and the documents many, so the index is built
over the items' terms and sent to every task, and the documents stream through it: the terms of
each one that the index knows give its scores for all items at once, and every item keeps its best documents in a
bounded heap. Only these heaps leave a task.

A term's weight follows from the number of documents that hold it, and a document's length from all its
terms, both counted over all documents first. Scores are integers, so they don't depend on the order of sums.

Terms are runs of ASCII letters and digits and of other characters beyond ASCII; only A to Z are lower-cased.
NULL texts and texts without terms are found by no item and count nowhere. Documents without ``doc_id`` take no part. Rows
that repeat a ``doc_id`` are documents of their own. Items without ``item_id`` are left out; the different
texts of a repeated ``item_id`` count as one text. An item without known terms has no row.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of, settled
from leakaudit.llm.words import batches_by_size

BEST = 20
#: Item texts that are indexed and sent to all tasks at a time.
BLOCK_BYTES = 4 << 20

#: Bytes of UTF-8 texts: those of terms, A to Z as a to z, and blanks for all others.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_PIECE = 1 << 20
_COUNTED = "doc_id long, n_terms long, terms array<int>, times array<int>"
_COUNTED_ARROW = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
_BEST = "item int, doc_ids array<long>, scores array<long>"
_BEST_ARROW = pa.schema([("item", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.int64()))])


def terms_of(text: str | None):
    """The terms of a text in order, in lists of those of about a million bytes."""
    data = (text or "").encode().translate(_TERM_BYTES)
    begin = 0
    while begin < len(data):
        end = data.find(b" ", begin + _PIECE)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


def count_terms(text: str | None) -> Counter:
    return sum((Counter(terms) for terms in terms_of(text)), Counter())


def _term_counter(numbers):
    """Each document's length and the counts of those of its terms that items hold."""

    def count(batches):
        number = numbers.value
        for batch in batches_by_size(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n, known = 0, Counter()
                for terms in terms_of(text.as_py()):
                    n += len(terms)
                    known.update(map(number.get, terms))
                known.pop(None, None)
                if n:
                    rows.append({"doc_id": doc_id, "n_terms": n, "terms": list(known), "times": list(known.values())})
            yield pa.RecordBatch.from_pylist(rows, schema=_COUNTED_ARROW)

    return count


class ItemIndex:
    """For each term the items that hold it and how often, with the terms' weights."""

    def __init__(self, items: list[Counter], numbers: dict[bytes, int], weights: np.ndarray):
        postings = defaultdict(list)
        for item, terms in enumerate(items):
            for term, times in terms.items():
                postings[numbers[term]].append((item, times))
        self.size, self.weights = len(items), weights
        self.postings = {term: np.array(found, dtype=np.int64).T for term, found in postings.items()}

    def scores(self, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray, times: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """The score of each item (row) for each document (column); ``docs``, ``terms`` and ``times`` are the counted terms."""
        norms = 75 + 25 * lengths * n_docs // n_terms
        values = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norms[docs]))
        out = np.zeros((self.size, len(lengths)), dtype=np.int64)
        order = np.argsort(terms, kind="stable")
        begins = np.flatnonzero(np.r_[True, np.diff(terms[order]) != 0])[: len(terms)]
        for own in np.split(order, begins[1:]) if len(terms) else []:
            items, repeats = self.postings[int(terms[own[0]])]
            out[np.ix_(items, docs[own])] += repeats[:, None] * values[own]
        return out


def _ranker(index, n_docs: int, n_terms: int, k: int):
    def rank(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in range(index.value.size)]  # (score, -doc_id), best first
        least = np.zeros(len(best), dtype=np.int64)
        step = max(1, 2_000_000 // max(1, len(best)))  # documents whose scores for all items are held at a time
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, len(whole), step)):
                terms, ids = batch.column("terms"), batch.column("doc_id").to_numpy()
                docs = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
                times = batch.column("times").flatten().to_numpy().astype(np.int64)
                scores = index.value.scores(batch.column("n_terms").to_numpy(), docs, terms.flatten().to_numpy(), times, n_docs, n_terms)
                better = (scores > 0) & (scores >= least[:, None])
                for item in np.flatnonzero(better.any(axis=1)).tolist():
                    own = np.flatnonzero(better[item])
                    best[item] = nlargest(k, best[item] + list(zip(scores[item, own].tolist(), (-ids[own]).tolist())))
                    if len(best[item]) == k:
                        least[item] = best[item][-1][0]
        rows = [{"item": i, "doc_ids": [-d for _, d in own], "scores": [s for s, _ in own]} for i, own in enumerate(best) if own]
        yield pa.RecordBatch.from_pylist(rows, schema=_BEST_ARROW)

    return rank


def _search_block(texts: DataFrame, items: list, k: int) -> DataFrame:
    spark = texts.sparkSession
    counts = [count_terms(r["text"]) for r in items]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(term for own in counts for term in own))}
    counted = settled(texts.mapInArrow(_term_counter(spark.sparkContext.broadcast(numbers)), _COUNTED), "counted-terms")
    total = counted.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).collect()  # as many as the block has terms
    weights = np.zeros(len(numbers), dtype=np.int64)
    for r in holding:
        weights[r["term"]] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * r["docs"] + 1)))
    index = spark.sparkContext.broadcast(ItemIndex(counts, numbers, weights))
    heaps = counted.where(F.size("terms") > 0).mapInArrow(_ranker(index, total["docs"], total["terms"] or 1, k), _BEST)
    each = heaps.select("item", F.explode(F.arrays_zip("doc_ids", "scores")).alias("one"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("one.scores").desc(), "one.doc_ids"))
    ranked = each.select("item", rank.alias("rank"), F.col("one.doc_ids").alias("doc_id"), F.col("one.scores").alias("score")).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, k: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents with a score above 0 for each item, equal scores by ``doc_id``."""
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.array_sort(F.collect_set(F.col("text").cast("string"))), " ").alias("text"))
    named = settled(named, "items")
    blocks = -(-(named.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0) // block_bytes)
    found = items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()  # about ``block_bytes``
        if rows:
            found = found.unionAll(_search_block(texts, rows, k))
    return found


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item of a folder."""
    return search_documents(documents_of(spark, source_dir), spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))
