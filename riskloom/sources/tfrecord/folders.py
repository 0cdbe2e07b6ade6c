"""TFRecord folders on shared storage, accessed through PyArrow because Python workers have no Hadoop client."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

from py4j.protocol import Py4JJavaError
from pyarrow import NativeFile, fs
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from riskloom.sources.filesystem import resolve_path

# Each output folder has a status file. It holds "complete" and the number of valid shards only while those shards
# form a consistent set. It holds "retired" once a later export to the same location has omitted the folder.
STATUS_FILE = "_STATUS"
WRITING = b"writing"
FINISHED = COMPLETE, RETIRED = (b"complete", b"retired")

# Maps Hadoop S3 config keys (without the "fs.s3a." prefix) to PyArrow option names.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

# Hadoop config prefixes for the other object stores that PyArrow supports, keyed by URI scheme.
OTHER_STORE_CONF_PREFIXES = {"gs": "fs.gs.", "abfs": "fs.azure.", "abfss": "fs.azure."}


class UnreachableStore(ValueError):
    """Raised when tasks cannot access a storage location with Spark's configuration."""


@dataclass(frozen=True)
class Folder:
    """A serializable handle to a folder that tasks can read and write."""

    system: fs.FileSystem
    path: str

    def child(self, name: str) -> "Folder":
        """Return the subfolder ``name``, or this folder if ``name`` is empty."""
        return Folder(self.system, f"{self.path}/{name}") if name else self

    def files(self, recursive: bool = False) -> dict[str, int]:
        """Return file sizes in bytes, keyed by path relative to this folder."""
        entries = self.system.get_file_info(
            fs.FileSelector(self.path, recursive=recursive)
        )
        return {
            info.path.removeprefix(f"{self.path}/"): info.size
            for info in entries
            if info.is_file
        }

    def write(self, name: str, content: bytes) -> None:
        """Write ``content`` to ``name``, overwriting any existing file and creating the folder as needed."""
        self.system.create_dir(self.path)
        with self.system.open_output_stream(
            f"{self.path}/{name}", compression=None
        ) as stream:
            stream.write(content)

    @contextmanager
    def replacing(self, name: str) -> Iterator[NativeFile]:
        """Yield an output stream to a hidden temporary file that replaces ``name`` only if the write succeeds."""
        temp_path = f"{self.path}/_{uuid.uuid4().hex}"
        try:
            with self.system.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            self.system.move(temp_path, f"{self.path}/{name}")
        except BaseException:
            with suppress(OSError):
                self.system.delete_file(temp_path)
            raise

    def open(self, name: str) -> NativeFile:
        """Open the file ``name`` as a binary input stream."""
        return self.system.open_input_stream(f"{self.path}/{name}", compression=None)

    def status(self) -> tuple[bytes, int | None]:
        """Return the state and shard count (None if absent) from the status file."""
        with self.open(STATUS_FILE) as stream:
            state, _, count = stream.read().strip().partition(b" ")
        return state, int(count) if count else None

    def set_status(self, state: bytes, shards: int | None = 0) -> None:
        """Write the state and number of current shards to the status file. None means all shards are current."""
        self.write(
            STATUS_FILE,
            b"%s\n" % state if shards is None else b"%s %d\n" % (state, shards),
        )


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` as Spark would and open it with the session's storage configuration.

    Uses the ``spark.hadoop`` settings from startup, overridden by any ``fs`` and ``dfs`` settings set at runtime.
    """
    prefix = "spark.hadoop."
    settings = spark.conf.getAll.items()
    hadoop_conf = {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
    hadoop_conf |= {
        key: value for key, value in settings if key.startswith(("fs.", "dfs."))
    }
    try:
        return open_folder(resolve_path(spark, path), hadoop_conf)
    except Py4JJavaError as error:
        raise UnreachableStore(
            f"cannot reach {path}: {error.java_exception.getMessage()}"
        ) from error
    except (OSError, PySparkException) as error:
        raise UnreachableStore(f"cannot reach {path}: {error}") from error


def open_folder(uri: str, hadoop_conf: Mapping[str, str]) -> Folder:
    """Open the folder at ``uri`` using ``hadoop_conf``. Fails fast if the settings cannot be passed to PyArrow."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return Folder(fs.LocalFileSystem(), "/" + rest.lstrip("/"))
    authority, _, path = rest.removeprefix("//").partition("/")
    if scheme in ("s3", "s3a", "s3n"):
        return Folder(
            fs.S3FileSystem(**_s3_options(authority, hadoop_conf)),
            f"{authority}/{path}",
        )
    if scheme == "hdfs":
        host = f"{scheme}://{authority.partition(':')[0]}"
        port = urlsplit(uri).port or 0
        return Folder(
            fs.HadoopFileSystem(host, port, extra_conf=dict(hadoop_conf)), f"/{path}"
        )
    if scheme not in OTHER_STORE_CONF_PREFIXES:
        raise UnreachableStore(f"record folders cannot be kept on {scheme}:")
    if unsupported := sorted(
        key for key in hadoop_conf if key.startswith(OTHER_STORE_CONF_PREFIXES[scheme])
    ):
        raise UnreachableStore(
            f"record folders cannot use {', '.join(unsupported)}; set these in the executors' environment"
        )
    return Folder(*fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}"))


def _s3_options(bucket: str, hadoop_conf: Mapping[str, str]) -> dict[str, str]:
    """Translate Hadoop S3A settings to PyArrow options. Per-bucket settings take precedence, as in Hadoop."""

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(
            f"fs.s3a.bucket.{bucket}.{name}", hadoop_conf.get(f"fs.s3a.{name}")
        )

    options = {
        option: get_setting(name)
        for name, option in S3_OPTIONS.items()
        if get_setting(name)
    }
    return options | {
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
    }
