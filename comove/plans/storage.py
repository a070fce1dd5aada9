"""Where jobs keep intermediate tables, and how they cut lineage.

Long plans are cut with a reliable ``checkpoint()`` into the folder the
cluster names in ``spark.checkpoint.dir``: shared storage that survives the
loss of any executor, and of the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Shared folder for job output, the same in every session that has the same settings.

    Spark keeps checkpoints in a new folder for each session, so that one
    can't hold state that outlives it; the folder above it can.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    return configured or (own.rstrip("/").rsplit("/", 1)[0] if own else spark.conf.get("spark.sql.warehouse.dir"))


def _checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints of this session. Only a local session may leave it unset."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="comove-checkpoints-"))
    return context.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Nothing is cached, so a later query never gets rows of files that have
    since changed.
    """
    _checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def durable_table(df: DataFrame) -> DataFrame:
    """:func:`durable` for tables that grow with the holdings.

    A checkpoint keeps whole rows as they are in memory. Here columns are
    compressed, which takes a small part of that space.
    """
    path = f"{_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _file_system(spark, path)
    return system.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any storage that Spark reads is a folder."""
    system, place = _file_system(spark, path)
    return system.exists(place) and system.getFileStatus(place).isDirectory()


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a file system that the machines mount; None on any other storage."""
    system, place = _file_system(spark, path)
    uri = system.makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def version(spark: SparkSession, path: str) -> str:
    """A short name for the state of a table's files, from their paths, sizes and times."""
    system, place = _file_system(spark, path)
    files, found = system.listFiles(place, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return short_name(repr(sorted(found)))


def short_name(text: str) -> str:
    """Twelve letters and digits that stand for a path or another text."""
    return hashlib.sha1(text.encode()).hexdigest()[:12]
