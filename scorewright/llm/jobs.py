"""The operators applied to the standard tables, each as one job of ``(spark, tables_dir)``.

Jobs return compact digests (counts, hashes, decisions); the operators
themselves return texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from scorewright.llm import (
    collocations,
    decontamination,
    language_model,
    line_dedup,
    near_duplicates,
    personal_data,
    piece_encoding,
    quality_rules,
    secret_scan,
    sharding,
    vector_search,
)
from scorewright.sources.tables import table_path


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", *columns)


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines per document, with a hash of the text that stays."""
    found = line_dedup.drop_shared_lines(_documents(spark, tables_dir, "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their two-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir, "text"), words=2)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under models of the corpus; a seventh of the documents is held out."""
    return language_model.score_texts(_documents(spark, tables_dir, "text"), "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the edit distance and place in words."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.with_leaks(_documents(spark, tables_dir, "text"), items)
    leaks = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.select("doc_id", F.col("leak.item").alias("item_id"), "leak.distance", "leak.first_word", "leak.n_words")


def _joined(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def _span_digest(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, a hash of their spans, and all spans as text."""
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(_joined(of(*base)).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return _span_digest(personal_data.with_personal_data(_documents(spark, tables_dir, "text")), ("email", "ip", "card", "phone"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = quality_rules.judge_documents(_documents(spark, tables_dir, "text", "lang", "source"))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return found.select(*names)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return _span_digest(secret_scan.with_secrets(_documents(spark, tables_dir, "text")), ("assign", "access", "hex"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of every document's token ids, and a hash of the text decoded from them."""
    found = piece_encoding.encode_and_decode(_documents(spark, tables_dir, "text"), piece_model())
    return found.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_by_size(_documents(spark, tables_dir, "text"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, of two to five words."""
    return collocations.mine_collocations(_documents(spark, tables_dir, "text", "lang"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20, factor=1.25)
