"""Writing outputs so that readers always see whole ones, and those of one run together.

A run writes its outputs to a hidden folder and releases them all with one rename of that folder:

* before the rename readers see the outputs of the release before, after it those of this run, and
  never a half-written table, rows of two runs, or none;
* a stopped run releases nothing, and a rerun replaces every output;
* readers ask for the newest release of an output (``read_output``, ``released``).

Releases are numbered and stay until retention outside the job removes them. A process that releases
the same outputs again and again, as a stream does with every batch, removes those it wrote itself,
except for the last two. The file system must rename folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

#: Folders under an output root: outputs being written, and those that readers see.
STAGED, RELEASES = "_staged", "releases"

_local_work_roots: dict[int, str] = {}
#: Releases that this process made, by output root and outputs, oldest first.
_released_here: dict[tuple[str, ...], list[str]] = {}


def new_run_id() -> str:
    """Sortable, unique id for one run of a job."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's ``spark.checkpoint.dir``.

    Only a local session with no checkpoint folder configured gets a fresh temporary folder
    (also registered as its checkpoint folder); on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _local_work_roots:
        folder = tempfile.mkdtemp(prefix="rxflow-")
        sc.setCheckpointDir(folder)
        _local_work_roots[key] = folder
    return _local_work_roots[key]


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop ``Path`` of ``path`` and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    located = jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stage(df: DataFrame, root: str, output: str, run_id: str, file_format: str = "parquet") -> str:
    """Write ``df`` as an output of a run, which can read it back from the returned folder.

    Other readers see it once the run is released. Parquet keeps NULL and the empty string distinct
    and stores the schema with the data.
    """
    folder = f"{root.rstrip('/')}/{STAGED}/{run_id}/{output}"
    df.write.mode("errorifexists").format(file_format).save(folder)
    return folder


def release(spark: SparkSession, root: str, run_id: str) -> dict[str, str]:
    """Make all staged outputs of a run the present ones, in one step; returns their folders by name."""
    root = root.rstrip("/")
    number = 1 + max((int(name.split("-")[0]) for name in folder_names(spark, f"{root}/{RELEASES}")), default=0)
    folder = f"{root}/{RELEASES}/{number:09d}-{run_id}"
    if not move(spark, f"{root}/{STAGED}/{run_id}", folder):
        raise OSError(f"could not release {root}/{STAGED}/{run_id}")
    outputs = sorted(folder_names(spark, folder))
    own = _released_here.setdefault((root, *outputs), [])
    own.append(folder)
    while len(own) > 2:  # readers may still be at the release before
        remove_own_folder(spark, own.pop(0))
    return {output: f"{folder}/{output}" for output in outputs}


def publish(df: DataFrame, root: str, output: str, run_id: str, file_format: str = "parquet") -> str:
    """Stage one output and release it on its own; returns its folder. ``df`` may read the present one."""
    stage(df, root, output, run_id, file_format)
    return release(df.sparkSession, root, run_id)[output]


def released(spark: SparkSession, root: str, output: str) -> str | None:
    """Folder of the newest release of an output; None if it was never released."""
    base = f"{root.rstrip('/')}/{RELEASES}"
    for name in sorted(folder_names(spark, base), reverse=True):
        folder, fs = hadoop_path(spark, f"{base}/{name}/{output}")
        if fs.exists(folder):
            return f"{base}/{name}/{output}"
    return None


def read_output(spark: SparkSession, root: str, output: str, file_format: str = "parquet") -> DataFrame:
    """The present version of an output; ``FileNotFoundError`` if there is none."""
    folder = released(spark, root, output)
    if folder is None:
        raise FileNotFoundError(f"{output} was never released under {root}")
    return spark.read.format(file_format).load(folder)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in a folder, which may be absent."""
    path, fs = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder, making the folders above its target; False if there is none to move."""
    old, fs = hadoop_path(spark, source)
    new, _ = hadoop_path(spark, target)
    if not fs.exists(old):
        return False
    fs.mkdirs(new.getParent())
    return fs.rename(old, new)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Several consumers then share one computation, and a lost executor costs a reread. The table
    stays for as long as lazy results may need it and goes with the work folder.
    """
    folder = f"{work_root(df.sparkSession)}/rxflow-stored/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``stored`` for use within a ``with`` block, which removes the table at its end."""
    spark = df.sparkSession
    folder = f"{work_root(spark)}/rxflow-stored/{label}-{uuid.uuid4().hex}"
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        remove_own_folder(spark, folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a work folder that the calling run created itself."""
    path, fs = hadoop_path(spark, folder)
    if fs.exists(path):
        fs.delete(path, True)
