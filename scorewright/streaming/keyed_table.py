"""A Parquet table keyed by some columns, maintained by micro-batches.

Each micro-batch writes the new rows of the keys it touched into its own
folder ``version=<batch id>``; a replayed batch overwrites its folder, so
writes are idempotent. Reading keeps, per key, the row of the highest
version (``max_by`` merges partial results, so a hot key costs one row per
task). A batch merges against the table *as of before its own version*, so
replaying a batch after a crash never counts its rows twice. Every so many
versions the table is compacted into a ``base=<version>`` snapshot, and reads
start from the newest snapshot, so read cost does not grow with the number of
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.session import list_dirs

VERSION = "_version"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def _numbers(self, prefix: str) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.path) if d.startswith(prefix + "="))

    def versions(self) -> list[int]:
        return self._numbers("version")

    def read(self, before: int | None = None) -> DataFrame:
        """Latest row per key over versions below ``before`` (all when None),
        starting from the newest compacted base below ``before``."""
        bases = [b for b in self._numbers("base") if before is None or b < before]
        start = max(bases) if bases else None
        versions = [v for v in self.versions() if (before is None or v < before) and (start is None or v > start)]
        paths = ([f"{self.path}/base={start}"] if start is not None else []) + [f"{self.path}/version={v}" for v in versions]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths).withColumn(
            VERSION, F.regexp_extract(F.input_file_name(), r"(?:version|base)=(\d+)", 1).cast("long")
        )
        cols = [f.name for f in self.schema.fields]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col(VERSION)).alias("_row")
        )
        return latest.select(*[F.col("_row").getField(c).alias(c) for c in cols])

    def write(self, rows: DataFrame, version: int) -> None:
        cols = [f.name for f in self.schema.fields]
        rows.select(*[F.col(f"`{c}`") for c in cols]).write.mode("overwrite").parquet(
            f"{self.path}/version={version}"
        )

    def compact(self, version: int) -> None:
        """Snapshot the table as of ``version`` into ``base=<version>``; later
        reads start there instead of at the first version. Rewriting the same
        snapshot after a replay is harmless."""
        snapshot = self.read(before=version + 1)
        snapshot.write.mode("overwrite").parquet(f"{self.path}/base={version}")

    def maybe_compact(self, version: int, every: int) -> None:
        if every > 0 and version % every == every - 1:
            self.compact(version)
