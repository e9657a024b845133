"""File and folder operations on any Hadoop-compatible file system."""

from contextlib import closing
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path; Spark's catalog resolves unqualified paths differently."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def path_to_url(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URL."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def copy_folder(spark: SparkSession, path: str, target: str) -> None:
    """Copy a small folder to a path that does not exist yet."""
    copy_args = (*hadoop_path(spark, path), *hadoop_path(spark, target))
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    if not file_util.copy(*copy_args, False, spark._jsc.hadoopConfiguration()):
        raise OSError(f"could not copy {path} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.delete(jvm_path, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getFileStatus(jvm_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def list_input_files(df: DataFrame) -> list[str]:
    """Return the input file paths of ``df``, decoded from the URLs that Spark reports."""
    return [unquote(url) for url in df.inputFiles()]


def is_read_from(df: DataFrame, path: str) -> bool:
    """Return whether any input file of ``df`` is at or under ``path``."""
    fs, jvm_path = hadoop_path(df.sparkSession, path)
    prefix = f"{fs.makeQualified(jvm_path).toUri().getPath()}/"
    return any(
        f"{unquote(urlparse(url).path)}/".startswith(prefix) for url in df.inputFiles()
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the success marker of a committed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def read_single_part_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of the single small part file that Spark wrote to ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    children = (status.getPath() for status in fs.listStatus(jvm_path))
    (part_file,) = (child for child in children if child.getName().startswith("part-"))
    return read_file(spark, part_file.toString())


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes()


def list_committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subfolders of ``path`` that contain a committed write."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return []
    children = (status.getPath() for status in fs.listStatus(jvm_path))
    return [
        child.getName()
        for child in children
        if fs.exists(child.suffix(f"/{SUCCESS_MARKER}"))
    ]
