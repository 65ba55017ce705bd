"""Jobs that sample and split applicants (fraction 0.5, test share 0.2, seed 42)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators import sampling as sm
from scorewright.params import DEFAULT_PARAMS
from scorewright.plans.preparation import data_processing_run as run_data_processing
from scorewright.plans.preparation import draw_split, load_applications
from scorewright.session import run_dir

P = DEFAULT_PARAMS


def sample_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exactly round(0.5 N) applicants drawn by seeded hash: key and label."""
    apps = load_applications(spark, base).select(P.key, P.label)
    return sm.sample_exact(apps, P.key, P.sample_fraction, P.seed)


def split_stratified(spark: SparkSession, base: str) -> DataFrame:
    """The sample split into train and test with the label proportions kept;
    also writes the train and test applicant tables."""
    split = draw_split(load_applications(spark, base), P)
    out = run_dir(spark, "split_stratified")
    split.write.mode("overwrite").partitionBy("split").parquet(out)
    written = spark.read.parquet(out)
    return written.select(P.key, P.label, "split")


def split_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Applicants per split and label after sampling and splitting."""
    return sm.split_label_counts(draw_split(load_applications(spark, base), P), P.label)


SHAPES_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_columns", T.IntegerType()),
])


def data_processing_run(spark: SparkSession, base: str) -> DataFrame:
    """Entry point of data processing: every sampled applicant's feature-matrix
    row with its split, after writing all train and test tables."""
    prepared = run_data_processing(spark, base, run_dir(spark, "data_processing_run"), P)
    return prepared.matrix


def stage_shapes_report(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of the written train and test feature and label tables."""
    prepared = run_data_processing(spark, base, run_dir(spark, "stage_shapes_report"), P)
    rows = []
    for name in ("x_train", "x_test", "y_train", "y_test"):
        df = spark.read.parquet(prepared.paths[name])
        rows.append((name, df.count(), len(df.columns)))
    return spark.createDataFrame(rows, SHAPES_SCHEMA)
