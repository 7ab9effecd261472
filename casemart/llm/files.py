"""Binary files that tasks write and read themselves, in any store that PyArrow can reach."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_url(url: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URL as Hadoop spells it."""
    if url.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:(//(?=/))?", "", url)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", url))


@contextmanager
def create(url: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is complete, so a lost task leaves no half file under it."""
    file_system, path = _resolve_url(url)
    folder, name = posixpath.split(path)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        unfinished, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(unfinished, path)


def open_file(url: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, path = _resolve_url(url)
    return file_system.open_input_file(path)
