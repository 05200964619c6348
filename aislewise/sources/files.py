"""Small-file utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, address: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `address`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(address)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, address: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = resolve_hadoop_path(spark, address)
    return fs.makeQualified(path).toString()


def get_directory_size(spark: SparkSession, address: str) -> int:
    """Return the total size in bytes of all files in a directory and its subdirectories."""
    fs, path = resolve_hadoop_path(spark, address)
    return fs.getContentSummary(path).getLength()


def make_directory(spark: SparkSession, address: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve_hadoop_path(spark, address)
    fs.mkdirs(path)


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files matching a glob pattern such as `folder/*.json`."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(path) or ())


def read_text(spark: SparkSession, address: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, path = resolve_hadoop_path(spark, address)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, address: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, path = resolve_hadoop_path(spark, address)
    if fs.exists(path):
        raise FileExistsError(address)
    _, temp_path = resolve_hadoop_path(spark, f"{address}.{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not publish {address}")
