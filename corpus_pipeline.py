"""Corpus pipeline: from raw documents to packed training batches.

Each stage takes the documents that the stage before it kept. Run it whole with
:func:`run`, or stage by stage, writing each result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driveline.llm.mixing import mixed_documents
from driveline.llm.packing import pack_in_order
from driveline.llm.quality import keep_good
from driveline.llm.simhash import keep_one
from driveline.llm.site_lines import drop_boilerplate
from driveline.llm.store import written
from driveline.llm.tokens import tokenizer_file
from driveline.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the compression bands."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; the first page with a line keeps it."""
    return drop_boilerplate(docs, keep_first=True).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them, in the order of the mix."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents, each with its batch and its place there; ``docs`` must come from Parquet files, whose order the batches keep."""
    return pack_in_order(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing the result of each before the next."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, tables_dir)
