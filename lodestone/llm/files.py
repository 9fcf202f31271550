"""Files that tasks write and read themselves, in any store that pyarrow knows by its scheme."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it; Hadoop writes local folders as ``file:/...``."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


@contextmanager
def replacing(uri: str) -> Iterator:
    """A stream whose bytes appear under ``uri`` all at once, when they are complete.

    A task that runs twice, after a lost executor or by speculation, so leaves one whole file.
    """
    system, path = locate(uri)
    folder, _, name = path.rpartition("/")
    system.create_dir(folder, recursive=True)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as stream:
        yield stream
    system.move(draft, path)
