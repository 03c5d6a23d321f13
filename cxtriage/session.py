"""Session settings the jobs are written for, and the shared work folder.

Jobs only need a SparkSession; ``get_session`` builds one with the settings
they assume for local runs (adaptive execution with skew handling, UTC
session time zone, Arrow transfer for pandas UDFs).  On a cluster use your
own session with the same settings.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Image tensors are ~200 KB each: keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "cxtriage", shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  When the setting is unset
    and Spark runs in local mode (tests, a laptop), a fresh folder is made
    and recorded in the session; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
    folder = tempfile.mkdtemp(prefix="cxtriage-work-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over given inputs, stable across reruns.

    Streaming jobs keep their checkpoints and outputs here, so calling the
    same job again resumes from its checkpoint instead of starting over.
    """
    import hashlib

    key = hashlib.sha1("|".join(os.path.abspath(i) if "://" not in i else i for i in inputs).encode()).hexdigest()[:12]
    return f"{shared_work_dir(spark)}/cxtriage/{job}/{key}"


_SHIPPED_KEY = "spark.cxtriage.pyfiles"


def ship_package(spark: SparkSession) -> None:
    """Make ``cxtriage`` importable in the Python workers that run its UDFs.

    Jobs with pandas UDFs call this once per session: the package is zipped
    on the driver and added with ``addPyFile``, which copies it to every
    executor.  Deployments that install the package on the cluster can set
    ``spark.cxtriage.pyfiles=installed`` to skip it.
    """
    if spark.conf.get(_SHIPPED_KEY, None):
        return
    import shutil
    from pathlib import Path

    pkg = Path(__file__).resolve().parent
    out = Path(tempfile.mkdtemp(prefix="cxtriage-pyfiles-"))
    archive = shutil.make_archive(str(out / "cxtriage"), "zip", root_dir=pkg.parent, base_dir=pkg.name)
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, archive)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system the session uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@contextmanager
def intermediate_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared work folder for one step's files, deleted when the step ends."""
    folder = f"{shared_work_dir(spark)}/cxtriage/steps/{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
