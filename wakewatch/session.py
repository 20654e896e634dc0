"""Session settings and shared folders.

Jobs that cut lineage or write intermediate tables use the cluster's shared folder named by
`spark.checkpoint.dir`.  A local session that names none gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are tuned for: adaptive execution (coalescing and skew handling), UTC session time,
# Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "wakewatch", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (plus `conf`)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
        if master.startswith("local"):
            # In local mode the driver is also the only executor.
            b = b.config("spark.driver.memory", "8g")
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


# Folder of each application whose session names none; a running session refuses changes of the setting itself.
_adopted: dict[str, str] = {}


def _known_dir(spark: SparkSession) -> str | None:
    context = spark.sparkContext
    return spark.conf.get(CHECKPOINT_KEY, None) or _adopted.get(context.applicationId) or context.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; on a cluster it must be set."""
    found = _known_dir(spark)
    if not found and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs that write intermediate tables need a shared folder")
    return found or use_checkpoint_dir(spark, tempfile.mkdtemp(prefix="wakewatch-"))


def use_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Keep the session's shared folder if it has one, else adopt `fallback` (for runs without a cluster)."""
    found = _known_dir(spark) or fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(found)
    _adopted.setdefault(spark.sparkContext.applicationId, found)
    return found


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/wakewatch/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to a fresh shared folder and read from there: cuts lineage and survives lost executors."""
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df` at `path` unless a committed write (`_SUCCESS`) is already there.

    The files go to a new folder beside it, which is renamed once complete, so a step that is retried after a crash
    neither repeats nor misses rows.  Files without `_SUCCESS` that lie at `path` are set aside under a name that
    readers skip; nothing is deleted.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    parent = path.rstrip("/").rpartition("/")[0]
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}"
    df.write.format(fmt).save(attempt)
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{parent}/_unfinished-{uuid.uuid4().hex}"))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), target):
        raise OSError(f"could not move {attempt} to {path}")


def new_run_folder(out_dir: str) -> str:
    """A fresh folder for one run of a job under `out_dir`; names sort by time."""
    return f"{out_dir.rstrip('/')}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run folder as complete: from now on it replaces earlier runs for readers."""
    fs, marker, _ = _fs(spark, f"{run}/_SUCCESS")
    fs.create(marker, True).close()


def latest_run_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The newest complete run folder under `out_dir`."""
    fs, p, _ = _fs(spark, out_dir)
    if not fs.exists(p):
        return None
    runs = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("run=")), reverse=True)
    folders = (f"{out_dir.rstrip('/')}/{name}" for name in runs)
    return next((f for f in folders if path_exists(spark, f"{f}/_SUCCESS")), None)
