"""File operations that Spark's readers and writers lack, for any Hadoop-compatible filesystem."""

import re
import uuid

from pyspark.sql import SparkSession

# Matches the string form of a Hadoop FileStatus for a zero-byte file.
_EMPTY_FILE_STATUS = r"\{path=([^\x00]*?); isDirectory=false; length=0;"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only `path`."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as reported by listings and file readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return True if `path` is a directory, and False if it is a file or does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM: fetching them individually costs several Py4J round trips each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return True if any file or directory matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the zero-byte files that match a glob pattern. Filtering runs in the JVM, so only matches reach Python."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    jvm = spark._jvm
    if not statuses:
        return []
    listing = jvm.scala.Predef.genericWrapArray(statuses).addString(
        jvm.scala.collection.mutable.StringBuilder(), "\0"
    )
    matcher = jvm.java.util.regex.Pattern.compile(_EMPTY_FILE_STATUS).matcher(listing)
    return [matcher.group(1) for _ in iter(matcher.find, False)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _create_atomically(spark: SparkSession, path: str, fill) -> None:
    """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        fill(stream)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already and is not replaced")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    _create_atomically(spark, path, lambda stream: stream.write(text.encode()))


def create_from_parts(
    spark: SparkSession, path: str, parts: list[str], head: str, tail: str
) -> None:
    """Create a single file atomically by concatenating `head`, the part files in order, and `tail`."""

    def write_content(stream) -> None:
        stream.write(head.encode())
        for part in parts:
            fs, hadoop_path = _resolve_hadoop_path(spark, part)
            part_stream = fs.open(hadoop_path)
            try:
                part_stream.transferTo(stream)
            finally:
                part_stream.close()
        stream.write(tail.encode())

    _create_atomically(spark, path, write_content)
