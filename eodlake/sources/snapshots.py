"""Versioned Parquet snapshots: the stand-in for tables and materialized views.

A snapshot ``name`` under a root folder is a set of version folders
``v00000001, v00000002, ...``.  A version is written completely by Spark's
commit protocol before its ``_SUCCESS`` marker appears, and readers only take
the newest version that has one, so they see the old or the new version and
never a partial write.  A rerun writes a further version, and nothing is
overwritten in place, which also means a plan that reads a snapshot is never
clobbered by a write of the same snapshot.

The root is a shared folder: by default the session's ``spark.checkpoint.dir``
(so that every executor sees it), which is also where lineage is cut.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})(?:_[0-9a-f]{8})?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session (tests, notebooks) a
    fresh folder under the system temporary directory is used and set as the
    checkpoint folder; a cluster session without the setting is an error,
    because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="eodlake-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/eodlake/{job}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def _versions(spark: SparkSession, root: str, name: str) -> list[tuple[int, str]]:
    """Number and folder of each version from the newest on, complete or not."""
    fs, p = _fs(spark, f"{root}/{name}")
    if not fs.exists(p):
        return []
    found = [(_VERSION.match(st.getPath().getName()), st) for st in fs.listStatus(p)]
    return sorted(((int(m.group(1)), st.getPath().toString()) for m, st in found if m and st.isDirectory()), reverse=True)


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def _complete_versions(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """Version number -> folder of each complete version."""
    return {v: folder for v, folder in _versions(spark, root, name) if _is_complete(spark, folder)}


def list_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    return sorted(_complete_versions(spark, root, name))


def latest_version(spark: SparkSession, root: str, name: str) -> int | None:
    """The newest complete version; older ones are not looked at, so a long history costs one listing."""
    return next((v for v, folder in _versions(spark, root, name) if _is_complete(spark, folder)), None)


def version_path(spark: SparkSession, root: str, name: str, version: int) -> str | None:
    """Folder of a complete version, or None."""
    return next((folder for v, folder in _versions(spark, root, name) if v == version and _is_complete(spark, folder)), None)


def write_snapshot(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    version: int | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of snapshot ``name`` and return it read back.

    ``version`` pins the version number, so that a retried write of the same
    logical step (a replayed micro-batch, a restarted job) is recognised: if
    that version is already complete it is reused, not written again.  A
    version left incomplete by a failure is ignored and never overwritten; the
    retry writes beside it.
    """
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, root, name)
        version = 1 if last is None else last + 1
    done = version_path(spark, root, name, version)
    if done is not None:
        return spark.read.parquet(done)
    path = f"{root}/{name}/v{version:08d}"
    if exists(spark, path):
        path = f"{path}_{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    v = latest_version(spark, root, name)
    return None if v is None else spark.read.parquet(version_path(spark, root, name, v))


def read_versions(spark: SparkSession, root: str, name: str, below: int | None = None) -> DataFrame | None:
    """All complete versions of an append-only snapshot (one part per version).

    ``below`` keeps only versions with a smaller number, so a step that is
    retried sees exactly what it saw the first time.
    """
    found = _complete_versions(spark, root, name)
    paths = [p for v, p in sorted(found.items()) if below is None or v < below]
    return spark.read.parquet(*paths) if paths else None

