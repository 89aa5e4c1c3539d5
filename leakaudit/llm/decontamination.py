"""Benchmark decontamination by templates, so that re-parameterised questions are found too.

Numbers (also prices and negative ones), names and units become typed placeholders: "Ann ran 5 km" and "Bob ran 7
miles" have one template. Windows of ``WINDOW`` template words of all documents are joined by hash with those of
the benchmark. Windows with the item's own words always count. The other matching windows of a run count only if
their slots are consistent: whatever stands for one value of the item stands for it in all of them, and
two names of the item never become one. Two numbers may. A document is contaminated by an item if the windows that
count are at least ``share`` of the item's.

Any capitalised word may be a name, so a template with more placeholders than other words is
no evidence. Such windows count only if they match word for word, whatever the case of the letters;
texts in capitals and items made of names or numbers are found by these. The share is
taken of all windows of the item or of those with a usable template, whichever is larger. An item with fewer words than a window is one window; one with
fewer than four words is too short to be matched. NULL texts match nothing. Repeated rows with one doc_id and text are reported once.

Before the join, a bitmap of fixed size over the benchmark's hashes drops nearly all windows that match nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of, settled
from leakaudit.llm.words import Words, batches_by_size, mix, split_words, windows

WINDOW = 8
LEAST_WORDS = 4
SHARE = 0.5
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz ton tons gram grams kilogram kilograms pound pounds ounce ounces ml l liter liters litre litres gallon gallons "
    "s sec secs min mins h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "% percent $ € £ dollar dollars euro euros cent cents degree degrees mph kmh"
)

_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b""".,;:!?"'()[]{}""", dtype=np.uint8))
_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (101, 102, 103))
#: The bitmap has one bit for each value of this many leading bits of a hash: 8 MB.
_BITMAP_BITS = 26
_BUCKET_BITS = 32_768
#: One row for each window of a text; ``slots`` are the values behind its placeholders, with their type in the last two bits.
_WINDOW = "id long, mark string, key long, words long, size int, equal boolean, begin int, last int, slots array<long>, solid boolean, n_windows int, n_solid int"
_NAME_SLOT = 3


@dataclass
class Template:
    """The words of a batch of texts as templates: ``shape`` has placeholders, ``value`` the words themselves."""

    first: np.ndarray
    shape: np.ndarray
    value: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        return self.shape < 104

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all windows the hashes of their templates and of their words, where they start, and whether the template is evidence."""
        shapes, at = windows(self.shape, self.first, size)
        slots = np.r_[0, np.cumsum(self.slots)]
        return shapes, windows(self.value, self.first, size)[0], at, 2 * (slots[at + size] - slots[at]) <= size


def _unit_hashes() -> np.ndarray:
    return np.sort(split_words(pa.array([UNITS])).hashes(lower=True))


def _lower_letters() -> np.ndarray:
    """The small letter of each character beyond ASCII that has one of the same length in UTF-8."""
    table = np.arange(1 << 16)
    for c in [*range(0x80, 0xD800), *range(0xE000, 1 << 16)]:
        small = chr(c).lower()
        if len(small) == 1 and len(small.encode()) == len(chr(c).encode()):
            table[c] = ord(small)
    return table


_LOWER_LETTERS = _lower_letters()


def _lower_beyond_ascii(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with small letters for capital ones of two or three bytes; A to Z stay."""
    out = data.copy()
    for length, first, last in ((2, 0xC2, 0xDF), (3, 0xE0, 0xEF)):
        at = np.flatnonzero((data >= first) & (data <= last))
        at = at[at + length <= len(data)]
        letter = data[at].astype(np.int64) & (0x3F >> (length - 1))
        for i in range(1, length):
            letter = letter << 6 | data[at + i] & 0x3F
        small = _LOWER_LETTERS[letter]
        at, small = at[small != letter], small[small != letter]
        for i in range(length - 1, 0, -1):
            out[at + i] = 0x80 | small & 0x3F
            small = small >> 6
        out[at] = (0xC0 if length == 2 else 0xE0) | small
    return out


#: Written before the digits of a number: minus and plus signs and the common currency signs, the longer ones in UTF-8.
_SIGNS = [sign.encode() for sign in "-+$\u2212\u2013\u00a2\u00a3\u00a4\u00a5" + "".join(map(chr, range(0x20A0, 0x20D0)))]
_SIGNED_NUMBER = re.compile(b"(?:" + b"|".join(map(re.escape, _SIGNS)) + rb"){1,2}[.,(]?[0-9]")


def _are_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words begin with a digit, or with a currency sign, a minus or both before one ("$5", "-3", "-\u20ac.50")."""
    number = (data[starts] >= 48) & (data[starts] <= 57)
    for word in np.flatnonzero(np.isin(data[starts], [sign[0] for sign in _SIGNS]) & (ends > starts + 1)).tolist():
        begin = data[starts[word] : min(ends[word], starts[word] + 10)].tobytes()
        number[word] = bool(_SIGNED_NUMBER.match(begin))
    return number


def template_of(column: pa.Array) -> Template:
    words = split_words(column)
    if not len(words.starts):
        return Template(words.first, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        ends -= (ends > starts + 1) & _PUNCTUATION[words.data[ends - 1]]
        starts += (ends > starts + 1) & _PUNCTUATION[words.data[starts]]
    value = Words(_lower_beyond_ascii(words.data), words.offsets, starts, ends, words.first).hashes(lower=True)
    initial, second = words.data[starts], words.data[np.minimum(starts + 1, len(words.data) - 1)]
    number = _are_numbers(words.data, starts, ends)
    name = ((initial >= 65) & (initial <= 90)) | ((initial == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    unit = np.r_[False, number[:-1]] & np.isin(value, _unit_hashes())
    unit[words.first[:-1][words.first[:-1] < len(unit)]] = False
    shape = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, value | np.uint64(1 << 63))))
    return Template(words.first, shape, value)


def _keys(hashes: np.ndarray, size: int, equal: bool) -> np.ndarray:
    """Join keys; windows of other sizes and hashes of templates and of words never meet."""
    return mix(hashes ^ np.uint64(size + 64 * equal))


def _slots(template: Template, at: np.ndarray, size: int) -> pa.ListArray:
    """For each window the values behind its placeholders, in order."""
    places = at[:, None] + np.arange(size)
    used = template.slots[places]
    own = places[used]
    values = template.value[own] & ~np.uint64(3) | (template.shape[own] - np.uint64(100))
    offsets = np.r_[0, np.cumsum(used.sum(axis=1))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _rows(batch: pa.RecordBatch, template: Template, size: int, equal: bool, keys, words, at, last, solid, n_windows=None, n_solid=None) -> pa.RecordBatch:
    text = np.searchsorted(template.first, at, "right") - 1
    count = lambda of_text: pa.nulls(len(at), pa.int32()) if of_text is None else pa.array(of_text[text].astype(np.int32))
    columns = {
        "id": batch.column("id").take(pa.array(text)),
        "mark": batch.column("mark").take(pa.array(text)),
        "key": pa.array(keys.view(np.int64)),
        "words": pa.array(words.view(np.int64)),
        "size": pa.array(np.full(len(at), size, dtype=np.int32)),
        "equal": pa.array(np.full(len(at), equal)),
        "begin": pa.array((at - template.first[text]).astype(np.int32)),
        "last": pa.array((last - template.first[text]).astype(np.int32)),
        "slots": pa.array([[]] * len(at), pa.list_(pa.int64())) if equal else _slots(template, at, size),
        "solid": pa.array(solid),
        "n_windows": count(n_windows),
        "n_solid": count(n_solid),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _item_windows(batches):
    """All windows of benchmark items, once by their words and, if the template is evidence, once by it."""
    for batch in batches_by_size(batches, "text"):
        template = template_of(batch.column("text"))
        lengths = np.diff(template.first)
        text_of = np.repeat(np.arange(len(lengths)), lengths)
        for size in np.unique(np.minimum(lengths[lengths >= LEAST_WORDS], WINDOW)).tolist():
            shapes, words, at, solid = template.windows(size)
            own = np.minimum(lengths[text_of[at]], WINDOW) == size
            shapes, words, at, solid = shapes[own], words[own], at[own], solid[own]
            counts = [np.bincount(text_of[x], minlength=len(lengths)) for x in (at, at[solid])]
            yield _rows(batch, template, size, True, _keys(words, size, True), words, at, at, solid, *counts)
            yield _rows(batch, template, size, False, _keys(shapes[solid], size, False), words[solid], at[solid], at[solid], solid[solid], *counts)


def _document_windows(bitmap, sizes: list[int]):
    """The windows of documents that may be in the benchmark; one with the same words comes once for each document."""

    def may_match(keys: np.ndarray) -> np.ndarray:
        bit = keys >> np.uint64(64 - _BITMAP_BITS)
        return (bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def find(batches):
        for batch in batches_by_size(batches, "text"):
            template = template_of(batch.column("text"))
            for size in sizes:
                shapes, words, at, solid = template.windows(size)
                keys = _keys(words, size, True)
                some = np.flatnonzero(may_match(keys))
                text = np.searchsorted(template.first, at[some], "right")
                order = np.lexsort((some, keys[some], text))
                some, text = some[order], text[order]
                new = np.r_[True, (keys[some][1:] != keys[some][:-1]) | (text[1:] != text[:-1])][: len(some)]
                one, last = some[new], some[np.r_[new[1:], True][: len(some)]]
                yield _rows(batch, template, size, True, keys[one], words[one], at[one], at[last], solid[one])
                keys = _keys(shapes, size, False)
                some = np.flatnonzero(solid & may_match(keys))
                yield _rows(batch, template, size, False, keys[some], words[some], at[some], at[some], solid[some])

    return find


def _texts(rows: DataFrame, key: str) -> DataFrame:
    text = F.col("text").cast("string")
    return rows.select(F.col(key).cast("long").alias("id"), F.md5(text).alias("mark"), text.alias("text")).where("text IS NOT NULL")


def _bitmap(items: DataFrame) -> np.ndarray:
    """A bit for the leading bits of each key."""
    bit = F.shiftrightunsigned("key", 64 - _BITMAP_BITS) + 1
    buckets = items.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((1 << _BITMAP_BITS) // _BUCKET_BITS * (_BUCKET_BITS // 8), dtype=np.uint8).reshape(-1, _BUCKET_BITS // 8)
    for row in buckets.collect():  # at most as many as the bitmap has
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.ravel()


def _consistent(pairs) -> F.Column:
    """Each value of the item has one value in the document, and no two names of the item share one."""
    names = F.filter(pairs, lambda p: p["here"].bitwiseAND(3) == _NAME_SLOT)
    return (F.size(F.array_distinct(pairs["here"])) == F.size(pairs)) & (F.size(F.array_distinct(names["there"])) == F.size(names))


def _found(documents: DataFrame, benchmark: DataFrame, share: float) -> DataFrame:
    """The report, with the hash of each document's text as ``mark``."""
    items = settled(_texts(benchmark, "item_id").distinct().mapInArrow(_item_windows, _WINDOW), "benchmark-windows")
    sizes = [row["size"] for row in items.select("size").distinct().collect()]
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(items))
    d = _texts(documents, "doc_id").mapInArrow(_document_windows(bitmap, sizes), _WINDOW).alias("d")
    same_window = (F.col("d.key") == F.col("i.key")) & (F.col("d.equal") | (F.col("d.words") != F.col("i.words")))
    matches = d.join(items.alias("i"), same_window).select(
        F.col("d.id").alias("doc_id"), "d.mark", F.col("i.id").alias("item_id"), F.col("i.mark").alias("item_mark"), "d.equal",
        F.when(~F.col("d.equal"), F.col("d.begin") - F.col("i.begin")).alias("shift"),
        F.struct(F.col("i.begin").alias("place"), "i.solid").alias("window"),
        F.zip_with("i.slots", "d.slots", lambda here, there: F.struct(here.alias("here"), there.alias("there"))).alias("slots"),
        "d.begin", (F.col("d.last") + F.col("d.size")).alias("end"), "i.n_windows", "i.n_solid",
    )
    pair = ["doc_id", "mark", "item_id", "item_mark", "n_windows", "n_solid"]
    runs = matches.groupBy(*pair, "equal", "shift").agg(
        F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"), F.min("begin").alias("begin"), F.max("end").alias("end"),
    )
    counted = runs.where(_consistent(F.col("slots"))).withColumn("window", F.explode("windows")).groupBy(*pair).agg(
        F.size(F.collect_set("window.place")).alias("all"), F.size(F.collect_set(F.when(F.col("window.solid"), F.col("window.place")))).alias("usable"),
        F.min("begin").alias("begin_word"), F.max("end").alias("end_word"), F.bool_and("equal").alias("exact"),
    )
    by_template = F.col("usable") * F.col("n_windows") > F.col("all") * F.col("n_solid")
    report = counted.withColumn("windows_found", F.when(by_template, F.col("usable")).otherwise(F.col("all"))).withColumn(
        "item_windows", F.when(by_template, F.col("n_solid")).otherwise(F.col("n_windows"))
    )
    return report.where(F.col("windows_found") >= share * F.col("item_windows"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """One row for each document and benchmark item found in it; clean documents have none."""
    numbers = [F.col(name).cast("long") for name in ("doc_id", "item_id", "windows_found", "item_windows", "begin_word", "end_word")]
    return _found(documents, benchmark, share).select(*numbers, "exact")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The rows in which no benchmark item is found, with all their columns."""
    found = settled(_found(documents, benchmark, share).select("mark").distinct(), "contaminated-texts")
    return documents.join(found, F.md5(documents["text"].cast("string")) == found["mark"], "left_anti")


def benchmark_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, as it is or with other names, numbers and units."""
    return find_contamination(documents_of(spark, source_dir), benchmark_of(spark, source_dir))
