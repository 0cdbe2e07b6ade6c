"""Small-file I/O and folder listings through the Hadoop file system that Spark uses for a path."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark's commit protocol writes this marker last, so its presence means the output is complete.
SUCCESS_MARKER = "_SUCCESS"


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by Spark's readers and writers, including session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and authority, so that it names the same place on every machine."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but also resolve mount table (ViewFs) paths to their target locations."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    missing_parts = []
    if fs.getChildFileSystems() is None or hadoop_path.toUri().getScheme() == "file":
        return hadoop_path.toString()
    while not (hadoop_path.isRoot() or fs.exists(hadoop_path)):
        hadoop_path, missing_parts = hadoop_path.getParent(), [
            hadoop_path.getName(),
            *missing_parts,
        ]
    target = fs.resolvePath(hadoop_path)
    if target.toUri().getScheme() == "viewfs":
        raise FileNotFoundError(f"no mount covers {path}")
    return "/".join([target.toString().rstrip("/"), *missing_parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = get_hadoop_conf(spark)
    input_file = parquet.util.HadoopInputFile.fromPath(
        get_fs_and_path(spark, path)[1], hadoop_conf
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file. Raises ``EOFError`` if the file system detects truncation or a checksum mismatch."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            raise EOFError(path) from error
        raise
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file and creating parent folders as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)
