"""File listing through ``pyarrow.fs``, so local paths and remote file systems list alike.

An input may name several paths and patterns, as Hadoop's file inputs do: items are separated by
commas, ``*`` and ``?`` match within one name, ``[a-c]`` and ``[^a-c]`` match one character, and
``{x,y}`` matches either alternative.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, replace

from pyarrow import fs as pafs


@dataclass(frozen=True)
class Listed:
    path: str  # path with its scheme, if it has one, so that any task can open it
    relative: str  # path below the root, without a leading slash
    size: int
    mtime: dt.datetime


def open_fs(root: str) -> tuple[pafs.FileSystem, str]:
    if not root:
        raise ValueError("a path is required")
    if root.startswith("file:"):
        root = root[5:]
        while root.startswith("//"):
            root = root[1:]
    if root.startswith(("s3a://", "s3n://")):
        root = "s3" + root[3:]
    return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)


def is_hidden(relative: str) -> bool:
    """Files whose own name starts with ``_`` or ``.`` are hidden."""
    return relative.rsplit("/", 1)[-1].startswith(("_", "."))


def _alternatives(item: str) -> list[str]:
    """``item`` with each ``{x,y}`` written out."""
    m = re.search(r"\{([^{}]*)\}", item)
    if not m:
        return [item]
    return [x for part in m[1].split(",") for x in _alternatives(item[: m.start()] + part + item[m.end() :])]


def _name_pattern(names: list[str]) -> re.Pattern[str]:
    """A pattern for the first names of a path, and whatever is below them."""
    special = {"*": "[^/]*", "?": "[^/]"}
    parts = (re.sub(r"\\?\*|\\?\?|\[\^?[^\]]+\]|[^*?\[]+|\[", lambda m: special.get(m[0]) or (m[0] if re.fullmatch(r"\[.+\]", m[0]) else re.escape(m[0])), x) for x in names)
    return re.compile("/".join(parts) + r"(?:/.*)?", re.S)


def list_files(root: str, include_hidden: bool = False) -> list[Listed]:
    """Every regular file that the input names, folders recursively, in path order and each once.

    ``relative`` is the path below the named folder. Patterns name the folder in front of their first
    special character, and several items the deepest folder that they have in common. An item that names no file is an error. A path that exists
    as written is taken as it is.
    """
    if not root:
        raise ValueError("a path is required")
    if "," not in root and not re.search(r"[*?\[{]", root) or _exists(root):
        return _listed(root, None, include_hidden)
    found: dict[str, Listed] = {}
    folders: list[list[str]] = []
    for given in re.split(r",(?![^{]*\})", root):
        files = []
        for item in _alternatives(given.strip()):
            names = item.split("/")
            first = next((i for i, x in enumerate(names) if re.search(r"[*?\[]", x)), None)
            if first is None:
                files += _listed(item, None, include_hidden) if _exists(item) else []
            elif _exists(base := "/".join(names[:first]) or "/"):
                files += _listed(base, _name_pattern(names[first:]), include_hidden)
        if not files:
            raise FileNotFoundError(given)
        found |= {x.path: x for x in files}
        folders += [x.path[: -len(x.relative) - 1].split("/") for x in files]
    shared = next((i for i, names in enumerate(zip(*folders, strict=False)) if len(set(names)) > 1), min(map(len, folders)))
    below = [replace(x, relative="/".join(x.path.split("/")[shared:])) for x in found.values()]
    return sorted(below, key=lambda x: x.relative)


def _exists(path: str) -> bool:
    filesystem, base = open_fs(path)
    return filesystem.get_file_info(base.rstrip("/") or "/").type != pafs.FileType.NotFound


def _listed(root: str, pattern: re.Pattern[str] | None, include_hidden: bool) -> list[Listed]:
    filesystem, base = open_fs(root)
    base = base.rstrip("/")
    info = filesystem.get_file_info(base or "/")
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(root)
    named = root.rstrip("/") if "://" in root else base
    if info.type == pafs.FileType.File:
        entries = [info]
        base, named = base.rsplit("/", 1)[0], named.rsplit("/", 1)[0]
    else:
        entries = filesystem.get_file_info(pafs.FileSelector(base or "/", recursive=True))
    out = []
    for e in entries:
        if e.type != pafs.FileType.File:
            continue
        rel = e.path[len(base) :].lstrip("/")
        if not include_hidden and is_hidden(rel) or pattern and not pattern.fullmatch(rel):
            continue
        mtime = e.mtime
        if mtime is not None and mtime.tzinfo is None:
            mtime = mtime.replace(tzinfo=dt.timezone.utc)
        out.append(Listed(f"{named}/{rel}", rel, e.size, mtime))
    out.sort(key=lambda x: x.relative)
    return out


def open_input(path: str):
    """The file at ``path``, to read from any place in it."""
    filesystem, p = open_fs(path)
    return filesystem.open_input_file(p)


def pack_by_size(files: list[Listed], target_bytes: int) -> list[list[Listed]]:
    """Group files into partitions of about ``target_bytes`` each (a large file is alone)."""
    groups: list[list[Listed]] = []
    current: list[Listed] = []
    size = 0
    for f in files:
        if current and size + f.size > target_bytes:
            groups.append(current)
            current, size = [], 0
        current.append(f)
        size += f.size
    if current:
        groups.append(current)
    return groups


#: A crawl of small files is read by about so many tasks, and no task gets further files beyond so many bytes.
TASKS = 128
TASK_BYTES = 128 << 20


def shared_out(files: list[Listed]) -> list[list[Listed]]:
    """``files`` in their order, in a group for each task; starting a task takes longer than reading a small file."""
    return pack_by_size(files, max(1, min(TASK_BYTES, sum(f.size for f in files) // TASKS)))
