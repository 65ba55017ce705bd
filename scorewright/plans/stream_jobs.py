"""Streaming jobs over the table folder: each processes the files that it hasn't
seen in an earlier call and returns the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.plans.model_jobs import stored_scorecard
from scorewright.session import stable_dir
from scorewright.streaming.feature_upsert import maintain_feature_matrix
from scorewright.streaming.installments import maintain_installment_rollup
from scorewright.streaming.latest_bureau import maintain_latest_bureau
from scorewright.streaming.scoring import score_arriving_applications
from scorewright.streaming.uploads import convert_arriving_uploads


def stream_latest_bureau(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of every bureau credit, kept by a stream of bureau files."""
    return maintain_latest_bureau(spark, base, stable_dir(spark, "stream_latest_bureau", base))


def stream_rollup_installments(spark: SparkSession, base: str) -> DataFrame:
    """The installment rollup kept current by a stream of payment files."""
    return maintain_installment_rollup(spark, base, stable_dir(spark, "stream_rollup_installments", base))


def stream_csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Status of every uploaded ``.csv`` file, converted once as uploads arrive."""
    return convert_arriving_uploads(spark, base, stable_dir(spark, "stream_csv_ingest", base))


def stream_score_applications(spark: SparkSession, base: str) -> DataFrame:
    """Scores of applications arriving as a stream, with the scorecard stored for these tables."""
    return score_arriving_applications(spark, base, stored_scorecard(spark, base), stable_dir(spark, "stream_score_applications", base))


def stream_feature_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The modelling table upserted by applicant as history rows stream in."""
    return maintain_feature_matrix(spark, base, stable_dir(spark, "stream_feature_upsert", base))
