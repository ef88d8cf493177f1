"""Session settings and output locations shared by the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC times, adaptive execution with
# skew-join splitting, and Arrow batches small enough for image rows.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}

OUTPUT_DIR_CONF = "spark.vultus.outputDir"


def build_session(master: str = "local[*]", app_name: str = "vultus", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    base = {**DEFAULT_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**base, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime settings that can change on a live session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.vultus.outputDir`` wins; otherwise a ``vultus-output`` folder in the
    shared checkpoint folder, and failing that in the session's warehouse
    folder.  On a cluster a warehouse folder without a file system in its name
    would be each machine's own disk, so that is an error.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        if base.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"outputs would go to the local folder {base}; set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to shared storage")
    return base.rstrip("/") + "/vultus-output"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Output folder of one job for one set of inputs (stable across reruns)."""
    tag = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p for p in inputs).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable.

    Reuses the cluster's ``spark.checkpoint.dir`` when set; only when it is
    unset does it set one, under the job output folder.
    """
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    ckpt = checkpoint_dir(spark) or output_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


_SHIPPED: set[str] = set()


SHIP_PACKAGE_CONF = "spark.vultus.shipPackage"


def ship_package(spark: SparkSession) -> None:
    """Make the ``vultus`` package importable on the executors (once per context).

    On a cluster the package is normally installed on the executors or passed
    with ``spark-submit --py-files``; set ``spark.vultus.shipPackage`` to
    ``false`` there and nothing is shipped.  Otherwise the package's source
    is zipped on the driver and added with ``addPyFile``, which serves it to
    every executor.
    """
    if spark.conf.get(SHIP_PACKAGE_CONF, "true").lower() == "false":
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="vultus-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
