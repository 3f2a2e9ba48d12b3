"""Direct file I/O from tasks, on a file system shared by all executors.

A task names its files by partition and renames each to its final path only once it is complete. A failed attempt
leaves a hidden temporary file, and the retry writes the same files again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``path`` on success. ``path`` must include a scheme."""
    fs, fs_path = _resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def open_mapped(path: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map for local paths and range reads otherwise."""
    fs, fs_path = _resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(fs_path)
    )


def list_folder(path: str) -> list[FileInfo]:
    """List the direct children of a folder, including hidden and empty files."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.get_file_info(FileSelector(fs_path))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", path)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
