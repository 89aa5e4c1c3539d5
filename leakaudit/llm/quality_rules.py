"""Quality rules as a short-circuit cascade, ordered by what each rejects per second.

A rule looks at a batch of whole texts and says which to reject. On a bounded
sample every rule is timed and its rejections counted; then the rule that
rejects most per second runs first, and each rule sees only the texts that all rules
before it let through. A text is kept if no rule rejects it, so the order changes
the cost and never the result.

NULL text counts as empty. An empty text has too few words and is rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of
from leakaudit.llm.words import batches_by_size, mix, split_words, windows

#: The order of the rules is estimated on about this many rows.
SAMPLE_ROWS = 2000

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123))
_BEGINS = (np.arange(256) & 0xC0) != 0x80  # first byte of a code point


class Texts:
    """Whole texts with measures that are taken when first asked for and then kept."""

    def __init__(self, column: pa.Array, known: dict[str, np.ndarray] | None = None):
        self.column = column
        self.known = known or {}
        self._words = None

    def where(self, mask: np.ndarray) -> "Texts":
        return Texts(self.column.filter(pa.array(mask)), {k: v[mask] for k, v in self.known.items()})

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self.known:
            self.known[measure] = getattr(self, f"_{measure}")()
        return self.known[measure]

    @property
    def words(self):
        if self._words is None:
            self._words = split_words(self.column)
        return self._words

    def _bytes_like(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each text the table marks."""
        return _sums(table[self.words.data], self.words.offsets)

    def _n_words(self):
        return np.diff(self.words.first)

    def _word_chars(self):
        words = self.words
        before = np.r_[0, np.cumsum(_BEGINS[words.data])]
        return _sums(before[words.ends] - before[words.starts], words.first)

    def _n_symbols(self):
        return self._bytes_like(_SYMBOLS)

    def _n_upper(self):
        return self._bytes_like(_UPPER)

    def _n_lower(self):
        return self._bytes_like(_LOWER)

    def _lines(self):
        """Lines with a word, and those of them that repeat an earlier line of their text."""
        out = np.zeros((len(self.column), 2), dtype=np.int64)
        for i, text in enumerate(self.column.to_pylist()):
            if text and "\n" in text:
                lines = [line for line in text.encode().split(b"\n") if line.strip()]
                out[i] = len(lines), len(lines) - len(set(lines))
            elif text:
                out[i, 0] = bool(text.encode().strip())
        return out

    def _n_lines(self):
        return self["lines"][:, 0]

    def _n_dup_lines(self):
        return self["lines"][:, 1]

    def _n_repeat_words(self):
        """Words that lie in a three-word window which occurs twice or more in its text."""
        words = self.words
        hashes, at = windows(words.hashes(), words.first, 3)
        own = mix(hashes + words.text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(own)
        same = own[order][1:] == own[order][:-1]
        begins = at[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else at
        covered = np.zeros(len(words.starts), dtype=bool)
        for i in range(3):
            covered[begins + i] = True
        return _sums(covered, words.first)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the values from each edge up to the next."""
    before = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return before[edges[1:]] - before[edges[:-1]]


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Texts], np.ndarray]


BASE_RULES = (
    Rule("fewer than 50 words", lambda t: t["n_words"] < 50),
    Rule("more than half of the words in repeated phrases", lambda t: 100 * t["n_repeat_words"] > 50 * t["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("more than one symbol in ten words", lambda t: 10 * t["n_symbols"] > t["n_words"]),
    Rule("more than half of the lines repeat earlier ones", lambda t: 2 * t["n_dup_lines"] > t["n_lines"]),
    Rule("more capitals than small letters", lambda t: t["n_upper"] > t["n_lower"]),
    Rule("mean word length outside 3 to 10", lambda t: (t["word_chars"] < 3 * t["n_words"]) | (t["word_chars"] > 10 * t["n_words"])),
)


def _trial(rules: Sequence[Rule]):
    def measure(batches):
        for batch in batches:
            rows = []
            for i, rule in enumerate(rules):
                texts, began = Texts(batch.column("text")), time.perf_counter()
                rejected = int(rule.rejects(texts).sum())
                rows.append({"rule": i, "seconds": time.perf_counter() - began, "rejected": rejected})
            yield pa.RecordBatch.from_pylist(rows)

    return measure


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample, highest first."""
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.select(F.col("text").cast("string")).sample(share, seed=11)
    found = sample.mapInArrow(_trial(rules), "rule long, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    rate = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rate.get(i, 0))]


def survivors(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts no rule rejects; each rule runs on those that are left."""
    kept = np.ones(len(texts.column), dtype=bool)
    for rule in rules:
        rejected = rule.rejects(texts)
        kept[np.flatnonzero(kept)[rejected]] = False
        texts = texts.where(~rejected)
    return kept


def _filter(rules: Sequence[Rule]):
    def keep(batches):
        for batch in batches_by_size(batches, "text"):
            yield batch.filter(pa.array(survivors(Texts(batch.column("text")), rules)))

    return keep


def keep_good_documents(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with all their columns."""
    return documents.mapInArrow(_filter(order_rules(documents, rules)), documents.schema)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _judge(rules: Sequence[Rule]):
    def judge(batches):
        for batch in batches_by_size(batches, "text"):
            texts = Texts(batch.column("text"))
            measures = [pa.array(texts[m], pa.int64()) for m in MEASURES]
            failed = np.logical_or.reduce([rule.rejects(texts) for rule in BASE_RULES])
            kept = survivors(texts, [*BASE_RULES, *(r for r in rules if r not in BASE_RULES)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *measures, pa.array(failed), pa.array(kept)], names=["doc_id", *MEASURES, "base_failed", "kept"])

    return judge


def judge_documents(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For every row its measures, whether it fails the two base rules, and whether it is kept."""
    schema = "doc_id long, " + "".join(f"{m} long, " for m in MEASURES) + "base_failed boolean, kept boolean"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_judge(order_rules(documents, rules)), schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict for all documents."""
    return judge_documents(documents_of(spark, source_dir))
