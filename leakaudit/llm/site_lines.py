"""Removal of lines that a site repeats on many of its pages.

For each host, the pages that contain a line are divided by all pages of the host. A
line above ``ratio`` is boilerplate (menus, footers, licence notes) and goes from
every page of that host; the same line stays on hosts where it is rare.

Lines are compared without blanks at their ends, and a page counts once for each line.
Pages of a host with equal whole texts count as one page, so copies of a page don't make
its content boilerplate; pages without a text count as one too.
Lines without a word always stay. A line must also be on at least ``least_pages`` pages,
so that small hosts keep their text. Rows without a host or text stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of, settled

BOILERPLATE_RATIO = 0.1
LEAST_PAGES = 5
#: Up to this many boilerplate lines are sent to every task (8 bytes each); more are joined by host.
MOST_SENT = 2_000_000

_BLANKS = " \t\r\x0b\x0c"


def _line_key(line):
    return F.xxhash64(F.trim(line, F.lit(_BLANKS)))


def boilerplate_lines(documents: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """host, line (a 64-bit hash), different pages with the line, different pages of the host."""
    texts = documents.select(F.col(host).cast("string").alias("host"), F.col("text").cast("string")).where("host IS NOT NULL")
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    # Copies are found by hashes, so only these and the hashes of lines are shuffled, never texts.
    pages = texts.select("host", F.xxhash64("text").alias("page"), lines.alias("lines")).groupBy("host", "page").agg(F.first("lines").alias("lines"))
    # Partial counts are added up before the shuffle, so a large host sends one row for each line and task.
    counts = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return counts.join(totals, "host").where((F.col("pages") > ratio * F.col("host_pages")) & (F.col("line") != _line_key(F.lit(""))))


def remove_site_boilerplate(documents: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """All rows and columns, with ``text`` freed of its host's boilerplate and ``lines_removed`` added at the end."""
    # A host has at most (mean lines of a page / ratio) such lines, so its list is short however many pages it has.
    by_host = settled(boilerplate_lines(documents, host, ratio, least_pages).groupBy("host").agg(F.collect_list("line").alias("lines")), "boilerplate")
    size = by_host.agg(F.sum(F.size("lines"))).first()[0] or 0
    known = by_host.select(F.col("host").alias("__host"), F.col("lines").alias("__lines"))
    joined = documents.join(F.broadcast(known) if size <= MOST_SENT else known, F.col(host).cast("string") == F.col("__host"), "left")
    lines = F.split(F.col("text").cast("string"), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__lines", _line_key(line)))
    found = F.col("__lines").isNotNull() & F.col("text").isNotNull()
    columns = {"text": F.when(found, F.array_join(kept, "\n")).otherwise(F.col("text"))}
    removed = F.when(found, F.size(lines) - F.size(kept)).otherwise(0).alias("lines_removed")
    return joined.select(*[columns.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns if c != "lines_removed"], removed)


def site_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on more than a tenth of its documents."""
    return remove_site_boilerplate(documents_of(spark, source_dir)).select("doc_id", "source", "text", "lines_removed")
