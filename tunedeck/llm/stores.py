"""Opens the folders that Spark names in Python workers, through Arrow's file systems."""

from __future__ import annotations

import re

# Schemes of Spark's S3 connectors; Arrow knows the same stores as s3.
_S3 = re.compile(r"^s3[an]://", re.I)


def arrow_uri(folder: str) -> str:
    """The folder's address in the form that Arrow takes."""
    return _S3.sub("s3://", folder)


def open_store(folder: str):
    """(file system, path in it) of a folder on any store that Arrow can read."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(folder))
