"""Data processing: the feature matrix, sampling and splitting.

The data-processing run validates the applicants, draws the exact-size
sample, splits it by label, rolls every history table up once (for both
splits together) and writes the train and test applicant, feature and label
tables. Rollups use all history rows, so which split an applicant lands in
never changes its features.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import rollups as ru
from scorewright.operators import sampling as sm
from scorewright.operators.quality import validate_applications
from scorewright.params import DEFAULT_PARAMS, ScorecardParams
from scorewright.sources import tables as tb

log = logging.getLogger(__name__)


def load_applications(spark: SparkSession, base: str) -> DataFrame:
    return tb.read_table(spark, base, tb.APPLICATIONS)


def build_feature_matrix(spark: SparkSession, base: str, params: ScorecardParams = DEFAULT_PARAMS,
                         applications: DataFrame | None = None) -> DataFrame:
    """Applicants with their own columns and the 19 rolled-up features."""
    apps = applications if applications is not None else load_applications(spark, base)
    return ru.feature_matrix(apps, tb.read_history(spark, base), params.key)


def draw_split(applications: DataFrame, params: ScorecardParams = DEFAULT_PARAMS) -> DataFrame:
    """``key, label, split`` for the sampled applicants."""
    base = applications.select(params.key, params.label)
    sample = sm.sample_exact(base, params.key, params.sample_fraction, params.seed)
    return sm.split_stratified(sample, params.key, params.label, params.test_size, params.seed)


@dataclass
class PreparedData:
    """Outputs of the data-processing run (tables read back from the stage folder)."""

    split: DataFrame      # key, label, split
    matrix: DataFrame     # split + every feature-matrix column of the sampled applicants
    paths: dict[str, str]
    shapes: list[tuple[str, int, int]]

    def features(self, which: str, label: str) -> DataFrame:
        return self.matrix.filter(F.col("split") == which).drop("split")


def data_processing_run(spark: SparkSession, base: str, stage_dir: str,
                        params: ScorecardParams = DEFAULT_PARAMS, all_features: DataFrame | None = None) -> PreparedData:
    """Sample, split and build the train and test tables under ``stage_dir``.

    ``all_features`` is the feature matrix of all applicants over ``base``, if it is
    stored already; the sampled applicants' rows then come from it without new rollups.
    """
    key, label = params.key, params.label
    apps = load_applications(spark, base)
    valid = validate_applications(apps, key, label, quarantine_path=f"{stage_dir}/quarantine_applications")
    split = draw_split(valid, params)
    split.write.mode("overwrite").parquet(f"{stage_dir}/split")
    split = spark.read.parquet(f"{stage_dir}/split")
    if all_features is None:
        sampled_apps = valid.join(split.select(key, "split"), key, "inner")
        # Rollups see every history row; one build serves both splits.
        matrix = ru.feature_matrix(sampled_apps, tb.read_history(spark, base), key)
    else:  # keys of valid applicants stand in one row
        matrix = all_features.join(split.select(key, "split"), key, "inner")
    matrix.write.mode("overwrite").partitionBy("split").parquet(f"{stage_dir}/matrix")
    matrix = spark.read.parquet(f"{stage_dir}/matrix")
    cols = [c for c in matrix.columns if c != "split"]
    paths = {}
    shapes = []
    for which in ("train", "test"):
        part = matrix.filter(F.col("split") == which)
        tables = {
            f"applications_{which}": part.select(*apps.columns),
            f"x_{which}": part.select(*[c for c in cols if c != label]),
            f"y_{which}": part.select(key, label),
        }
        for name, df in tables.items():
            path = f"{stage_dir}/{name}"
            df.write.mode("overwrite").parquet(path)
            paths[name] = path
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    for which in ("train", "test"):
        shapes.append((f"x_{which}", int(counts.get(which, 0)), len(cols) - 1))
        shapes.append((f"y_{which}", int(counts.get(which, 0)), 2))
    for name, rows, columns in shapes:
        log.info("%s: %d rows, %d columns", name, rows, columns)
    matrix = matrix.select(*cols, "split")
    return PreparedData(split, matrix, paths, shapes)
