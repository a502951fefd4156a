"""Spark session settings the jobs expect.

Jobs run on any session; :func:`build_session` is a convenience for local
runs and tests.  Times are kept in UTC so that timestamps read from Parquet
and dates derived from text do not depend on the machine's zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "panelcast",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str = "16g",
) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    In local mode the driver JVM is the only executor, so its heap is what the
    tree learners' per-task aggregation buffers share.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: the session's ``spark.checkpoint.dir``.

    Spark applies that setting to the context's checkpoint directory itself.
    When it is absent and the session runs in local mode, a new temporary
    folder is made once per application and set as the context's checkpoint
    directory; on a cluster the setting is required, since a machine-local
    folder would not be shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        import tempfile

        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="panelcast-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output tables under the shared checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, name: str, base_dir: str) -> str:
    """The lasting place of table ``name`` made from the input tables in ``base_dir``; a rerun writes there again."""
    import hashlib

    return f"{checkpoint_root(spark)}/tables/{name}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"
