"""Secret scanning with patterns and a character model, in built-in SQL functions only.

Three patterns find the usual shapes: assignments to names such as ``password``, access key ids
and long runs of hexadecimal digits. A character model adds random strings without a telling
shape: two first-order Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples, and a string is a secret where the logarithm of
their likelihood ratio exceeds ``MARGIN``.

Spans count code points from 0, end exclusive. NULL and empty texts have none.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex")
#: The models are trained on about this many documents; the counts they keep don't grow with it.
TRAINING_DOCUMENTS = 20_000
#: A string is taken as random if that is e**MARGIN times as likely as an ordinary identifier.
MARGIN = 7.0
LEAST_LENGTH = 16

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
_CANDIDATE = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+(?![^\x00-\x7F])"
_CUT = "\x01"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches as (start, rank, kind, end, value), in order."""
    # Matches are set between marks; the pieces' lengths then give the places.
    pieces = F.split(F.regexp_replace(F.translate(text, _CUT, "\x02"), pattern, f"{_CUT}$0{_CUT}"), _CUT)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece)
        span = F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), piece.alias("value"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def placed(pieces: Column) -> Column:
        # Adding to a list copies it, so blocks of pieces, each beginning outside a match, have short lists of their own.
        block = (2 * F.ceil(F.sqrt(F.size(pieces)) / 2)).cast("int")

        def add_block(state: Column, first: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.lit(False).alias("inside"), none.alias("found"))
            return _with(F.aggregate(F.slice(pieces, first, block), start, add), lambda own: F.struct(own["at"].alias("at"), F.concat(state["found"], own["found"]).alias("found")))

        begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.when(F.size(pieces) > 1, F.aggregate(F.sequence(F.lit(1), F.size(pieces), block), begin, add_block, lambda state: state["found"])).otherwise(none)

    return _with(pieces, placed)


def pattern_spans(text: Column) -> Column:
    """The spans of the three patterns by start, then by kind in the order of ``KINDS``."""
    # Only the value's length decides on an assignment, after it has taken its characters.
    assigned = F.filter(_spans(text, ASSIGNMENT, "assign", 0), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 6)
    return F.array_sort(F.concat(assigned, _spans(text, "AKIA[A-Z0-9]{16,}", "access", 1), _spans(text, "[0-9a-f]{24,}", "hex", 2)))


def _pair_numbers(text: Column) -> Column:
    """All pairs of neighbouring characters as numbers, through the characters' places in the alphabet."""
    # The text is split once; taking characters by their place would walk from its start each time.
    places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(_ALPHABET), c) - 1)
    pairs = F.zip_with(places, F.slice(places, F.lit(2), F.greatest(F.size(places) - 1, F.lit(0))), lambda a, b: a * len(_ALPHABET) + b)
    return F.filter(pairs, lambda pair: pair.isNotNull())


def train_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from rows of (value, is_secret)."""
    size = len(_ALPHABET)
    clean = samples.where(F.col("value").rlike(f"^[{_ALPHABET[:-1]}-]{{2,}}$"))
    pairs = clean.select("is_secret", F.explode(_pair_numbers(F.col("value"))).alias("pair"))
    counts = {(r["is_secret"], r["pair"]): r["n"] for r in pairs.groupBy("is_secret", "pair").agg(F.count("*").alias("n")).collect()}  # bounded by the alphabet

    def logs(label: bool) -> list[float]:
        n = [[counts.get((label, a * size + b), 0) for b in range(size)] for a in range(size)]
        total = sum(map(sum, n))
        single = [(sum(row[b] for row in n) + 0.5) / (total + 0.5 * size) for b in range(size)]
        # pairs that are rare in the sample lean on how common the second character is
        return [math.log((n[a][b] + 5 * single[b]) / (sum(n[a]) + 5)) for a in range(size) for b in range(size)]

    return [r - o for r, o in zip(logs(True), logs(False))]


def log_likelihood_ratio(value: Column, model: list[float]) -> Column:
    """How much likelier the value is as a random string than as an identifier, as a logarithm."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(_pair_numbers(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def labelled_samples(documents: DataFrame, rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Samples for the models: values that the patterns find, and long words and numbers outside them."""
    text = documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).sample(min(1.0, rows / max(1, documents.count())), seed=5)
    found = text.select(F.explode(pattern_spans(F.col("text"))).alias("span")).select("span.value")
    secret = found.select(F.regexp_extract("value", r"([A-Za-z0-9+/_-]+)$", 1).alias("value"), F.lit(True).alias("is_secret"))
    words = text.select(F.explode(F.regexp_extract_all(F.regexp_replace("text", ASSIGNMENT, " "), F.lit(r"(?<![^\s])(?:[A-Za-z][A-Za-z_-]{7,}|[0-9]{8,})(?![^\s.,;:!?])"), F.lit(0))).alias("value"))
    return secret.unionAll(words.select("value", F.lit(False).alias("is_secret")))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(documents: DataFrame, model: list[float], margin: float = MARGIN) -> DataFrame:
    """doc_id, the spans of the patterns, and all spans with those that the model adds (kind ``random``)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = documents.select("doc_id", text.alias("text")).select("doc_id", "text", pattern_spans(F.col("text")).alias("base"))
    random = F.filter(
        _spans(F.col("text"), _CANDIDATE, "random", len(KINDS)),
        lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & (log_likelihood_ratio(s["value"], model) > margin),
    )
    return known.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("spans"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the number of secrets of each kind, a digest of their spans, and all spans."""
    documents = documents_of(spark, source_dir)
    found = find_secrets(documents, train_model(labelled_samples(documents)))
    return found.select("doc_id", *[_count("base", kind) for kind in KINDS], F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
