"""Session helpers: building a session for scripts and tests, and finding the
shared folder where jobs keep their stage tables and streaming checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "scorewright") -> SparkSession:
    """A session configured for small local runs (tests, the command line)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to storage every executor can reach). Only a
    local session without the setting gets a fresh folder under the system
    temporary directory, which is then registered as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that "
            "write stage tables or streaming checkpoints"
        )
    root = tempfile.mkdtemp(prefix="scorewright-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the shared checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/scorewright/{job}/{run_id}"


def stable_dir(spark: SparkSession, job: str, base: str) -> str:
    """The one folder of a job over the tables in ``base``, the same in every session."""
    return run_dir(spark, job, hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16])


def new_version(spark: SparkSession, job: str, base: str) -> str:
    """A folder for the next output of a job; it replaces the earlier one once it is complete.

    Earlier versions stay readable for jobs that are still running on them and are
    left to the storage's retention rules.
    """
    home = stable_dir(spark, job, base)
    return f"{home}/v{len(list_dirs(spark, home)):09d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, job: str, base: str, last_table: str) -> str | None:
    """The newest version whose ``last_table``, which the job writes last, is complete."""
    home = stable_dir(spark, job, base)
    complete = [v for v in list_dirs(spark, home) if path_exists(spark, f"{home}/{v}/{last_table}/_SUCCESS")]
    return f"{home}/{complete[-1]}" if complete else None


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())
