"""Session helpers: shared storage folders and literal construction.

Jobs that write intermediate or output tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. The folder is read from
the session; only a local session without one gets a fresh folder of its
own, so that on a cluster every executor sees the same storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors can reach."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
            )
        import tempfile

        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/vitrina-{name}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    store, target = _located(spark, path)
    return store.exists(target)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order of name."""
    store, target = _located(spark, pattern)
    return sorted(f.getPath().toString() for f in store.globStatus(target) or [])


def source_state(spark: SparkSession, *paths: str) -> tuple:
    """Names, sizes and times of the files of tables; differs once a table is rewritten."""
    found = []
    for path in paths:
        store, target = _located(spark, path)
        found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in store.listStatus(target)]
    return tuple(sorted(found))


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have the store drop ``path``, a folder made by this run, when the session's JVM ends."""
    store, target = _located(spark, path)
    store.deleteOnExit(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Drop a folder that this run has made."""
    store, target = _located(spark, path)
    store.delete(target, True)


def claim_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails when it exists, so only one of several writers succeeds."""
    store, target = _located(spark, path)
    store.create(target, False).close()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts lineage like a reliable checkpoint, but stores columns, so later reads
    load only what they use. The table is dropped when the session's JVM ends.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: _dt.date | _dt.datetime | str) -> Column:
    """A DATE literal."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    text = value.isoformat() if isinstance(value, _dt.date) else value
    return F.lit(text).cast("date")


def years_before(value: _dt.datetime, years: int) -> _dt.datetime:
    """Calendar years back, keeping the time of day (29 February -> 28)."""
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)


def utc_text(col: Column) -> Column:
    """An instant's UTC wall clock as ``yyyy-MM-ddTHH:mm:ss.ffffff``, whatever the session zone.

    Counted from the epoch without a zone: formatting a shifted local time would move
    hours that a change to summer time skips.
    """
    micros = F.unix_micros(col)
    seconds = F.make_dt_interval(secs=F.floor(micros / 1_000_000).cast("decimal(18,6)"))
    clock = (F.lit("1970-01-01").cast("timestamp_ntz") + seconds).cast("string")
    return F.concat(F.replace(clock, F.lit(" "), F.lit("T")), F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))


def materialize(df):
    """Cut lineage: checkpoint ``df`` reliably under the shared folder.

    Used where a frame that is costly to compute (a search, a replay state)
    is read several times by the plan that follows.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
