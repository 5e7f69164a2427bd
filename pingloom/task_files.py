"""Access shared storage from inside Spark tasks, for operations that Spark's readers and writers do not support.

Spark's writers cannot set an output file's name, and its readers skip empty files.
"""

import errno
import fcntl
import os
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

_LISTING_BATCH_SIZE = 10_000
# Error codes returned by mounts that do not support file locking.
_LOCK_UNSUPPORTED_ERRNOS = (errno.ENOLCK, errno.ENOSYS, errno.ENOTSUP)

# Pickle this module by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri({"file": rest, "s3a": f"s3:{rest}"}.get(scheme, uri))


@contextmanager
def whole_file(storage: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write ``path`` atomically by writing a hidden temporary file and renaming it on success.

    A retry overwrites the temporary file left by an interrupted attempt. Attempts may also run concurrently,
    because an executor that Spark has marked as lost can still be writing.
    """
    directory, _, name = path.rpartition("/")
    storage.create_dir(directory)
    with _acquire_write_path(storage, f"{directory}/.{name}.unfinished") as temp_path:
        sink = storage.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        )
        try:
            with sink:
                yield sink
        except Exception:
            storage.delete_file(temp_path)
            raise
        storage.move(temp_path, path)


@contextmanager
def _acquire_write_path(storage: fs.FileSystem, path: str) -> Iterator[str]:
    """Yield ``path``, or a unique sibling path if another process is writing to it.

    Only mounted file systems can interleave concurrent writes; HDFS has leases, and object store writes are atomic.
    """
    if not isinstance(storage, fs.LocalFileSystem):
        yield path
        return
    with open(path, "ab") as lock_file:
        try:
            fcntl.flock(lock_file, fcntl.LOCK_EX | fcntl.LOCK_NB)
            # The previous lock holder may have renamed the file to its final path since we opened it.
            is_available = os.path.samestat(os.fstat(lock_file.fileno()), os.stat(path))
        except OSError as error:
            is_available = error.errno in _LOCK_UNSUPPORTED_ERRNOS
        yield path if is_available else f"{path}.{uuid4().hex}"


def supports_sharded_listing(uri: str) -> bool:
    """Return whether a directory can be listed lazily, as on a mounted file system; other stores list eagerly."""
    return uri.startswith("file:")


def list_shard(uri: str, shard_index: int, shares: int) -> Iterator[list[fs.FileInfo]]:
    """Yield one shard of a directory listing in bounded batches. For a file, shard 0 yields the file itself."""
    storage, path = resolve_uri(uri)
    path_info = storage.get_file_info(path)
    if path_info.type != fs.FileType.Directory:
        yield [path_info] if shard_index == 0 else []
    elif supports_sharded_listing(uri):
        with os.scandir(path) as entries:
            shard_paths = (
                entry.path
                for entry in entries
                if crc32(os.fsencode(entry.name)) % shares == shard_index
            )
            while batch := list(islice(shard_paths, _LISTING_BATCH_SIZE)):
                yield storage.get_file_info(batch)
    else:
        entries = storage.get_file_info(fs.FileSelector(path))
        yield from (
            entries[start : start + _LISTING_BATCH_SIZE]
            for start in range(0, len(entries), _LISTING_BATCH_SIZE)
        )
