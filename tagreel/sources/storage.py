"""Shared storage: small file operations, output folders and intermediate tables.

Paths go through the Hadoop FileSystem API, so they can point to HDFS, an object store or a local disk.
"""

import atexit
import json
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tagreel.session import is_single_process

logger = logging.getLogger(__name__)

# Parquet codec for cuts and their documents. It compresses their text much better than Spark's default.
TEXT_CODEC = "zstd"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or folder by size and modification time, to detect added or rewritten files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return f"{size_in_bytes(spark, path)}-{fs.getFileStatus(hadoop_path).getModificationTime()}"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file. Fails if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, or raise ``FileExistsError``. Only one concurrent writer succeeds.

    This is only as atomic as the file system's rename, which Spark's streaming checkpoints also rely on.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    create_file(spark, temp_path, text)
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _get_fs_and_path(
        spark, path
    )
    context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    try:
        context.rename(
            hadoop.Path(temp_path),
            hadoop_path,
            spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0),
        )
    except Py4JJavaError as error:
        fs.delete(hadoop.Path(temp_path), False)
        if fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, visible to every executor, that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder, which goes when the program ends.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_folder = tempfile.mkdtemp(prefix="tagreel-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_folder)
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a new one in shared storage."""
    if output is None:
        output = f"{get_shared_folder(spark)}/tagreel/output-{uuid.uuid4().hex}"
        logger.info("No output folder given; writing to %s", output)
    return output


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates its lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    folder = _scratch_folder.get() or f"{get_shared_folder(df.sparkSession)}/tagreel"
    return write_table(df, f"{folder}/rows-{uuid.uuid4().hex}", compression)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` output to a temporary folder that is deleted when the ``with`` block exits."""
    folder = f"{get_shared_folder(spark)}/tagreel/scratch-{uuid.uuid4().hex}"
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def write_report(
    spark: SparkSession, output: str, name: str, metrics: Mapping[str, object]
) -> None:
    """Log a run's metrics and write them to a new JSON file under ``output/reports``."""
    text = json.dumps(dict(metrics))
    logger.info("%s: %s", name, text)
    create_file(spark, f"{output}/reports/{name}-{uuid.uuid4().hex}.json", text + "\n")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )
