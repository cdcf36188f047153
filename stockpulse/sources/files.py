"""Writing whole files from executors, safely under task retries.

A file is first written under a hidden temporary name in its target folder
and then renamed into place, so a retried or speculative task replaces the
file with another complete copy and a reader never sees a partial one.
Paths may be local or any URI pyarrow's file systems understand.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from contextlib import contextmanager

from pyarrow import fs as pafs


def _resolve(path: str):
    path = re.sub("^s3[an]://", "s3://", path)  # Spark's names for the same store
    path = re.sub("^file:/(?!/)", "file:///", path)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


@contextmanager
def atomic_output(path: str):
    """A stream to a new file that takes its name once it is complete."""
    filesystem, target = _resolve(path)
    folder, name = posixpath.split(target)
    filesystem.create_dir(folder, recursive=True)
    temporary = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
    with filesystem.open_output_stream(temporary) as out:
        yield out
    filesystem.move(temporary, target)


def write_file_atomic(path: str, data: bytes) -> None:
    with atomic_output(path) as out:
        out.write(data)


def read_file(path: str) -> bytes:
    filesystem, target = _resolve(path)
    with filesystem.open_input_stream(target) as src:
        return src.read()


def exists(path: str) -> bool:
    filesystem, target = _resolve(path)
    return filesystem.get_file_info(target).type != pafs.FileType.NotFound


def list_names(folder: str) -> set[str]:
    """Names of the files directly inside ``folder``; empty when it does not exist."""
    filesystem, target = _resolve(folder)
    if filesystem.get_file_info(target).type == pafs.FileType.NotFound:
        return set()
    infos = filesystem.get_file_info(pafs.FileSelector(target, recursive=False))
    return {posixpath.basename(i.path) for i in infos if i.type == pafs.FileType.File}


def list_folders(folder: str) -> set[str]:
    """Names of the folders directly inside ``folder``; empty when it does not exist."""
    filesystem, target = _resolve(folder)
    if filesystem.get_file_info(target).type == pafs.FileType.NotFound:
        return set()
    infos = filesystem.get_file_info(pafs.FileSelector(target, recursive=False))
    return {posixpath.basename(i.path) for i in infos if i.type == pafs.FileType.Directory}
