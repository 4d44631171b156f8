"""From raw documents to packed training sequences.

Stages, in order: drop documents in no known language, delete repeated passages, keep one of each group of
near-duplicates, drop documents that copy benchmark items, and pack what is left into sequences.  Each stage
takes (spark, docs, data_dir) and works on all the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm import queries
from gradeflow.llm.decontaminate import without_contaminated
from gradeflow.llm.language import fit_triples, identify_languages
from gradeflow.llm.line_dedup import delete_repeated_lines
from gradeflow.llm.packing import pack_documents
from gradeflow.llm.set_join import one_of_each_group
from gradeflow.llm.stored import shipped, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the labelled languages; rows without a doc_id stay."""
    model = fit_triples(docs.select(F.col("doc_id").alias("id"), "lang", "text"))
    found = identify_languages(queries.document_evidence(docs.where("doc_id IS NOT NULL")), model)
    rejected = stored(found.where("NOT accepted").select(F.col("doc_id").alias("_rejected")).distinct(), "rejected")
    return docs.join(shipped(rejected), F.col("doc_id") == F.col("_rejected"), "left_anti")


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs; documents that lose all their text go."""
    cut = delete_repeated_lines(docs).where("lines_deleted = 0 OR trim(text) != ''")
    return cut.withColumn("n_chars", F.when(F.col("lines_deleted") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return without_contaminated(docs, queries.table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", delete_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each stage's result is written as Parquet and read back by the next."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
