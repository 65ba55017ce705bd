"""Removal of lines that many documents share, in DataFrame operations only.

Lines are exploded, normalised and hashed; the distinct documents per hash are
counted; lines over the threshold go, except in the document with the largest
id; what stays is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.texts import WHITE_SPACE, ascii_lower


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at both ends and with
    A-Z lower-cased. Keys of at least ``min_chars`` code points found in at
    least ``min_docs`` documents keep their lines only in the largest id.

    A null or empty text is one empty line and becomes the empty text. Rows
    with equal ids count as one document, also those without an id, which sort
    below all others. Every row comes back, repeated ones included; existing
    columns named ``n_lines`` or ``n_dropped`` are replaced.

    Only hashes and positions are shuffled by line; a line that a large part of
    all rows hold is counted before the shuffle, and the join that finds its
    places again is one that Spark splits when it is skewed.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.xxhash64(text).alias("text_hash"),
        F.posexplode(F.split(text, "\n", -1)).alias("position", "line"),
    )
    keys = lines.select("id", "text_hash", "position", F.btrim("line", F.lit(WHITE_SPACE)).alias("key")).where(
        F.char_length("key") >= min_chars
    )
    # Two hashes with different seeds make 128 bits: no chance collisions at any corpus size.
    keys = keys.select("id", "text_hash", "position", ascii_lower(F.col("key")).alias("key")).select(
        "id", "text_hash", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )
    shared = (
        keys.groupBy("h1", "h2", "id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("one").alias("n_docs"), F.max("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    gone = (
        keys.join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
        .agg(F.sort_array(F.collect_set("position")).alias("gone"))
    )

    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    whole = F.coalesce(F.col("row")[text_col], F.lit(""))
    joined = row.join(
        gone, F.col("row")[id_col].eqNullSafe(F.col("gone_id")) & (F.xxhash64(whole) == F.col("gone_hash")), "left"
    ).select("row", "gone", F.split(whole, "\n", -1).alias("lines"))

    # What stays are the stretches between the dropped positions.
    gone_at, lines_of = F.col("gone"), F.col("lines")

    def stretch(k):
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(gone_at, k - 1) + 1)
        end = F.when(k == F.size(gone_at), F.size(lines_of)).otherwise(F.get(gone_at, k))
        return F.slice(lines_of, start + 1, end - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone_at)), stretch)), "\n")
    text_out = F.when(gone_at.isNull(), F.coalesce(F.col("row")[text_col], F.lit(""))).otherwise(kept)
    return joined.select(
        *[text_out.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
        F.size("lines").cast("long").alias("n_lines"),
        F.when(gone_at.isNull(), 0).otherwise(F.size(gone_at)).cast("long").alias("n_dropped"),
    )
