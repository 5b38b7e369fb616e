"""File access inside Spark tasks, where Python cannot use Spark's Hadoop client."""

from __future__ import annotations

from pyarrow import fs

from leanseason.operators.execution import portable


@portable
def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    return (
        (fs.LocalFileSystem(), "/" + path.lstrip("/"))
        if scheme == "file"
        else fs.FileSystem.from_uri(uri)
    )
