"""Score applications as they arrive with a stored scorecard.

Each micro-batch builds the feature-matrix rows of its applicants (history
restricted to them by a semi join), scores them from the stored state and
writes the scores under its own batch folder: a replayed batch rewrites the
same rows, so a restart neither drops nor repeats an applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators import rollups as ru
from scorewright.session import list_dirs
from scorewright.sources import tables as tb
from scorewright.sources.state import ScorecardState
from scorewright.streaming.sources import run_available, table_stream

SCORES = "SK_ID_CURR bigint, probability double, prediction int, points double"


def score_arriving_applications(spark: SparkSession, folder: str, state: ScorecardState, out_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    from scorewright.plans.model_jobs import score_with_state

    history = tb.read_history(spark, folder)
    stream = table_stream(spark, folder, tb.APPLICATIONS, max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select("SK_ID_CURR")
        hist = {n: ru.semi_join_cohort(h, keys) for n, h in history.items()}
        rows = ru.feature_matrix(batch, hist)
        score_with_state(rows, state).write.mode("overwrite").parquet(f"{out_dir}/scores/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(step), f"{out_dir}/checkpoint")
    parts = [f"{out_dir}/scores/{d}" for d in list_dirs(spark, f"{out_dir}/scores") if d.startswith("batch=")]
    if not parts:
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(*parts)
