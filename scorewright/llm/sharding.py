"""Even sharding of documents by longest-processing-time scheduling.

Groups of equal texts stay together. Sorted by size, groups go to the
least-loaded shard through a heap. To keep the heap bounded at any corpus
size, groups smaller than one bundle's fair share travel in hash bundles.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item: largest item first, always to the least-loaded shard (ties: lowest number)."""
    heap = [(0, s) for s in range(shards)]
    out = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        load, shard = heapq.heappop(heap)
        out[k] = shard
        heapq.heappush(heap, (load + sizes[k], shard))
    return out


def shard_by_size(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_bytes: int = 8,
    bundles_per_shard: int = 512,
    rows_per_cell: int = 2000,
) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    A row's size is the UTF-8 bytes of its text plus ``row_bytes``. Rows with
    equal texts share a shard; a null text counts as the empty one, and rows
    without an id or repeated rows are placed like any other. ``slot`` numbers
    the rows of a shard from 0 without gaps. No rows give an empty result.

    With B = shards * ``bundles_per_shard``, a group that holds at least 1/B of
    all bytes is an item of its own, all others share B hash bundles: the driver
    sees at most 2B sizes, whatever the corpus holds, and loads differ by no
    more than the smallest items.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("g1"),
        F.xxhash64(F.lit(1), text).alias("g2"),
    )
    bundles = shards * bundles_per_shard
    groups = rows.groupBy("g1", "g2").agg(F.sum("size").alias("bytes"))
    total, n_rows = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    is_large = F.col("bytes") * bundles >= F.lit(total or 0)
    # Items: (g1, g2) of a large group, or (bundle, null).
    item = [
        F.when(is_large, F.col("g1")).otherwise(F.pmod("g1", F.lit(bundles))).alias("i1"),
        F.when(is_large, F.col("g2")).alias("i2"),
    ]
    items = groups.groupBy(*item).agg(F.sum("bytes").alias("bytes")).orderBy("i1", "i2").collect()
    placed = least_loaded([r["bytes"] for r in items], shards)
    schema = "i1 long, i2 long, shard int"
    homes = spark.createDataFrame([(r["i1"], r["i2"], s) for r, s in zip(items, placed, strict=True)], schema)
    large = homes.where("i2 is not null").select(F.col("i1").alias("g1"), F.col("i2").alias("g2"), F.col("shard").alias("own"))
    small = homes.where("i2 is null").select(F.col("i1").alias("bundle"), F.col("shard").alias("shared"))
    placed_rows = (
        rows.join(F.broadcast(large), ["g1", "g2"], "left")
        .withColumn("bundle", F.pmod("g1", F.lit(bundles)))
        .join(F.broadcast(small), "bundle", "left")
        .select("id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    )

    # Slots: rows are ranked within cells of bounded size; cells are offset by the rows before them.
    cells = max(1, -(-n_rows // (shards * rows_per_cell)))
    placed_rows = placed_rows.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed_rows.groupBy("shard", "cell")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size")
    return (
        placed_rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "cell"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("rank")).cast("long").alias("slot"))
    )
