"""List, read and write object store files on the executors.

Spark's built-in file sources list on a single machine and skip empty files, and its writers do not
support custom file names.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs

from reelmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Folder entries have a null n_bytes.
ENTRY_SCHEMA = "object_key string, written_at timestamp, n_bytes bigint"

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "written_at": pa.timestamp("us", "UTC"),
        "n_bytes": pa.int64(),
    }
)
_ENTRY_BATCH_SIZE = 10_000
_BODY_BATCH_SIZE = 256
_MAX_CONCURRENT_REQUESTS = 16


@dataclass(frozen=True)
class ObjectStoreTasks:
    """``mapInArrow`` functions for the store at ``uri``. Object keys are paths relative to it."""

    uri: str

    @classmethod
    def at(cls, root: str) -> ObjectStoreTasks:
        """Create tasks for a qualified Hadoop path, failing fast if PyArrow cannot open it."""
        uri = quote(re.sub(r"^s3[an]:", "s3:", root), safe="/:@")
        try:
            arrow_fs.FileSystem.from_uri(uri)
        except (pa.ArrowException, OSError) as error:
            raise ValueError(
                f"page files are not supported at {root}; use the archive"
            ) from error
        return cls(uri)

    def list_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """List the direct children of each folder in ``object_key``, skipping hidden entries."""
        for folder in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            entries = (
                (f"{folder}/{name}", mtime_ns // 1000, n_bytes)
                for name, mtime_ns, n_bytes in self._entries(folder)
                if not name.startswith((".", "_"))
            )
            while chunk := list(islice(entries, _ENTRY_BATCH_SIZE)):
                yield pa.record_batch(
                    list(zip(*chunk, strict=True)), schema=_ENTRY_ARROW_SCHEMA
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read each ``object_key`` and append its contents as a binary ``body`` column."""
        file_system, base_path = arrow_fs.FileSystem.from_uri(self.uri)

        def read_object(key: str) -> bytes:
            with file_system.open_input_stream(
                f"{base_path}/{key}", compression=None
            ) as stream:
                return stream.read()

        with _request_mapper(file_system) as map_requests:
            for batch in batches:
                for start in range(0, len(batch), _BODY_BATCH_SIZE):
                    chunk = batch[start : start + _BODY_BATCH_SIZE]
                    bodies = map_requests(read_object, chunk["object_key"].to_pylist())
                    yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each non-null ``body`` atomically and pass the other columns through."""
        file_system, base_path = arrow_fs.FileSystem.from_uri(self.uri)
        has_atomic_uploads = file_system.type_name in ("s3", "gcs")
        ensure_dir = cache(file_system.create_dir)

        def write_object(key: str, body: pa.Scalar) -> None:
            if {"", ".", ".."} & set(key.split("/")):
                raise ValueError(f"not a key inside the store: {key!r}")
            target_path = write_path = f"{base_path}/{key}"
            if not has_atomic_uploads:
                folder = posixpath.dirname(target_path)
                ensure_dir(folder)
                write_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(write_path, compression=None) as stream:
                stream.write(body.as_buffer())
            if write_path != target_path:
                file_system.move(write_path, target_path)

        with _request_mapper(file_system) as map_requests:
            for batch in batches:
                to_write = batch.filter(batch["body"].is_valid())
                list(
                    map_requests(
                        write_object,
                        to_write["object_key"].to_pylist(),
                        to_write["body"],
                    )
                )
                yield batch.drop_columns("body")

    def _entries(self, folder: str) -> Iterator[tuple[str, int, int | None]]:
        file_system, base_path = arrow_fs.FileSystem.from_uri(self.uri)
        path = f"{base_path}/{folder}"
        if file_system.type_name != "local":
            for info in file_system.get_file_info(arrow_fs.FileSelector(path, True)):
                yield info.base_name, info.mtime_ns or 0, (
                    info.size if info.is_file else None
                )
        elif os.path.isdir(path):
            # Stream local listings so memory use does not grow with the number of files.
            with os.scandir(path) as entries:
                for entry in (
                    entry for entry in entries if not entry.name.startswith(".")
                ):
                    stat_result = entry.stat()
                    size = stat_result.st_size if entry.is_file() else None
                    yield entry.name, stat_result.st_mtime_ns, size


@contextmanager
def _request_mapper(file_system: arrow_fs.FileSystem) -> Iterator[Callable]:
    """Yield a ``map`` function, threaded for remote stores because requests are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        yield map if file_system.type_name == "local" else pool.map
