"""Session helpers: UTC time, shared scratch folders, table loading."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


_shipped: set[str] = set()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (block times are UTC instants) and make
    the package importable by Python workers."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so pandas
    UDFs resolve their functions wherever Python workers start.

    The zip is built on the driver and handed to SparkContext.addPyFile, which
    serves it to every executor; no executor reads the driver's folder.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="abiflow-pkg-"), "abiflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Staged tables and streaming checkpoints live here so that every executor
    can read them and they survive executor loss.  When the setting is unset
    and Spark runs in local mode, a fresh local folder is used; on a cluster
    an unset setting is an error, because a machine-local folder would not
    be visible to the other hosts.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        _CHECKPOINT_KEY, None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running abiflow jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="abiflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and cut its lineage.

    Used for registry-sized frames that a job reads several times (a size
    check, a collect of definitions, a join).  The reliable checkpoint lives
    under the shared checkpoint folder, so it survives executor loss.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark)}/abiflow/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as Parquet under the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
