"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "chemlists", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    Adaptive execution sizes shuffles at run time and splits skewed join
    partitions; the UI is off because jobs here are batch runs.
    ``checkpoint_dir`` is only applied when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only when none is set.

    A local session, whose tasks all run on this machine, gets a new scratch folder instead
    of an error when there is no fallback either.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    target = configured or fallback
    if not target and re.match(r"local(\[|$)", spark.sparkContext.master):
        target = tempfile.mkdtemp(prefix="chemlists-")
    if not target:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def shared_uri(spark: SparkSession) -> str:
    """The shared folder as Spark's readers and writers take it, with its scheme if it has one."""
    ensure_checkpoint_dir(spark)
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return (root or os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))).rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Spark checkpoints go to a per-application subfolder of it; job outputs and
    stream progress go under it directly so that they survive restarts.
    """
    ensure_checkpoint_dir(spark)
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


#: Raised when jobs begin to store their output or progress differently, so that what they stored before is left aside.
STORED_FORMAT = 2


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` over the given inputs.

    The folder name includes a digest of the input locations, so reruns over the
    same inputs replace (or, for streams, resume) the same output, also after an update of this package.
    """
    key = "\x00".join([str(STORED_FORMAT), *(os.path.abspath(p) for p in inputs)])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "chemlists-jobs", job, digest)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Decoders run as Python on the executors and are pickled by module name, so
    the package travels with the job as a zipped py-file, the same as
    ``--py-files``. The zip is staged on the driver only; Spark's file server
    hands it to each executor, so no executor reads the driver's disk and no
    job data goes through that folder. Set ``chemlists.shipPackage=false``
    when the package is installed on the cluster already.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if spark.conf.get("chemlists.shipPackage", "true").lower() == "false":
        _SHIPPED.add(sc.applicationId)
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="chemlists-"), "chemlists.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
