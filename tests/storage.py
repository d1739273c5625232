"""Test helper for verifying that a job does not read specific table directories."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in the given directories so that reads fail."""
    files = (
        file
        for folder in folders
        for file in Path(urlparse(folder).path).glob("*.parquet")
    )
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents, "there is nothing that the job could wrongly read"
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
