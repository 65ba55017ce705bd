"""Keep the installment rollup current while payment rows stream in.

Late rows that sort among an applicant's last three replace older ones; repeated
rows count each time they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.rollups import INSTALLMENTS_SPEC
from scorewright.streaming.feature_upsert import KEY, maintain_rollups


def maintain_installment_rollup(spark: SparkSession, folder: str, out_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """``SK_ID_CURR, AVG_PAYMENT_AMOUNT, AVG_LAST_3_PAYMENTS`` of every applicant with payments."""
    rollup = maintain_rollups(spark, folder, out_dir, [INSTALLMENTS_SPEC], max_files_per_trigger)
    return rollup.select(KEY, *INSTALLMENTS_SPEC.feature_names)
