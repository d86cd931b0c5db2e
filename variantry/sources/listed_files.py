"""Executor-side file listing and reading. A *file* is a dict with ``path``, ``size`` and ``modified_nanos``.

Errors specific to a file are recorded as its *problem*. Other errors may be transient, so they are raised for
Spark to retry the task.
"""

import io
import os
from collections.abc import Iterator
from contextlib import suppress

from pyarrow import fs

from variantry.sources.task_files import file_system_of, get_filesystem_path

BAD_NAME = "bad_name"
CHANGED = "changed"
NO_PERMISSION = "no_permission"
NOT_UTF8 = "not_utf8"
NOT_FOUND = "vanished"

_DEFAULT_METADATA = {"is_folder": False, "size": 0, "modified_nanos": 0}


def expand(entry: dict, recursive: bool) -> Iterator[dict]:
    """Yield a directory's children, or any other ``entry`` itself. If ``recursive``, yield only files with metadata."""
    try:
        if entry["is_folder"]:
            for child in _list_directory(entry["path"]):
                yield from expand(child, recursive) if recursive else [child]
        elif recursive and entry.get("size") is None:
            yield _file_info_to_entry(
                entry["path"],
                file_system_of(entry["path"]).get_file_info(
                    get_filesystem_path(entry["path"])
                ),
            )
        else:
            yield entry
    except (FileNotFoundError, PermissionError) as error:
        yield _DEFAULT_METADATA | {
            "path": entry["path"],
            "problem": _classify_error(error),
        }


def check_file(file: dict) -> str | None:
    """Return a problem code if the file is unreadable or has changed since it was listed, otherwise None."""
    file_system = file_system_of(file["path"])
    path = get_filesystem_path(file["path"])
    try:
        file_system.open_input_file(path).close()
        current = _file_info_to_entry(file["path"], file_system.get_file_info(path))
    except (FileNotFoundError, PermissionError) as error:
        return _classify_error(error)
    return (
        None
        if (current["size"], current["modified_nanos"])
        == (file["size"], file["modified_nanos"])
        else CHANGED
    )


def read_text(file: dict) -> tuple[str | None, str | None]:
    """Return ``(text, None)`` or ``(None, problem)``. The file is checked after reading to catch concurrent writes."""
    try:
        with file_system_of(file["path"]).open_input_file(
            get_filesystem_path(file["path"])
        ) as stream:
            content = stream.read(file["size"])
        return (
            (None, problem)
            if (problem := check_file(file))
            else (content.decode(), None)
        )
    except (FileNotFoundError, PermissionError, UnicodeDecodeError) as error:
        return None, _classify_error(error)


def read_line_blocks(file: dict, block_bytes: int) -> Iterator[bytes]:
    """Yield line-aligned blocks of about ``block_bytes``, stopping silently if the file is missing or inaccessible."""
    file_system = file_system_of(file["path"])
    path = get_filesystem_path(file["path"])
    with suppress(FileNotFoundError, PermissionError), io.BufferedReader(
        file_system.open_input_file(path)
    ) as stream:
        while lines := stream.readlines(block_bytes):
            yield b"".join(lines)


def _list_directory(uri: str) -> Iterator[dict]:
    """Yield a directory's entries. Local mounts are scanned lazily; other file systems return the listing at once."""
    file_system = file_system_of(uri)
    path = get_filesystem_path(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(fs.FileSelector(path)):
            yield _file_info_to_entry(uri + info.path[len(path) :], info)
        return
    with os.scandir(os.fsencode(path)) as children:
        for child in children:
            name = child.name.decode(errors="backslashreplace")
            entry = {"path": f"{uri.rstrip('/')}/{name}", "is_folder": child.is_dir()}
            yield (
                entry
                if name.encode() == child.name
                else entry | _DEFAULT_METADATA | {"problem": BAD_NAME}
            )


def _file_info_to_entry(uri: str, info: fs.FileInfo) -> dict:
    if info.type not in (fs.FileType.File, fs.FileType.Directory):
        raise FileNotFoundError(uri)
    return {
        "path": uri,
        "is_folder": not info.is_file,
        "size": info.size or 0,
        "modified_nanos": info.mtime_ns or 0,
    }


def _classify_error(error: Exception) -> str:
    return {
        FileNotFoundError: NOT_FOUND,
        PermissionError: NO_PERMISSION,
        UnicodeDecodeError: NOT_UTF8,
    }[type(error)]
