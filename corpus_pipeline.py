"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it kept and the folder of the tables; all but the last
return the columns of ``documents``. Stages are joined by Parquet tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import decontamination, line_dedup, near_duplicates, piece_encoding, quality_rules
from scorewright.llm.jobs import piece_model
from scorewright.llm.texts import cut_lineage
from scorewright.session import run_dir
from scorewright.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_documents(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that others share; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.select(*[F.char_length("text").cast(t).alias(c) if c == "n_chars" else c for c, t in docs.dtypes])


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8).

    Rows that share a ``doc_id`` are told apart by their texts; repeated rows are
    one document and stay or go together. Rows without an id, and texts without
    words, stay.
    """
    row_id = F.col("doc_id").alias("row_id")
    shared = cut_lineage(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("shared_id")))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")
    if not shared.isEmpty():  # their numbers lie above all usual ids, so that another document of the group is preferred
        by_text = F.xxhash64("doc_id", "text").bitwiseAND(2**62 - 1) + 2**62
        rows = rows.join(shared, F.col("doc_id") == F.col("shared_id"), "left")
        row_id = F.when(F.col("shared_id").isNull(), F.col("doc_id")).otherwise(by_text).alias("row_id")
    rows = rows.select("doc", row_id, "text")
    copies = near_duplicates.near_duplicates(rows, id_col="row_id").where("not kept").select("row_id").distinct()
    return rows.join(copies, "row_id", "left_anti").select("doc.*")


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.with_leaks(docs, items, keep_text=True).where(F.size("leaks") == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as packed token ids, with the text decoded from them."""
    return piece_encoding.encode_and_decode(docs, piece_model()).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality", quality),
    ("shared_lines", shared_lines),
    ("near_copies", near_copies),
    ("benchmark", benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the token table, which is written to the shared checkpoint folder like the others."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = run_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
