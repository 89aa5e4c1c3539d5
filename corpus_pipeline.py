"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns a table; it
is written as Parquet and read again for the next. The last stage returns the
pieces of the packed sequences, all others the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm.decontamination import benchmark_of, remove_contaminated
from leakaudit.llm.near_duplicates import keep_one_of_each_group
from leakaudit.llm.packing import pack_documents
from leakaudit.llm.quality_rules import keep_good_documents
from leakaudit.llm.site_lines import remove_site_boilerplate
from leakaudit.llm.tables import documents_of, settled
from leakaudit.llm.token_ids import default_tokenizer


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good_documents(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats everywhere; ``n_chars`` follows the text."""
    cleaned = remove_site_boilerplate(docs)
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Documents are linked if their five-word shingles have a Jaccard similarity of 0.8 or more.
    """
    return keep_one_of_each_group(docs, size=5, percent=80)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, benchmark_of(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents_of(spark, sf_dir)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
