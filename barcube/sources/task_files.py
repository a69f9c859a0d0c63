"""File access from Python tasks, which use PyArrow file systems instead of Hadoop's."""

from __future__ import annotations

import string
import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value, so executors need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path. Credentials come from the executor's environment."""
    scheme, colon, rest = uri.partition(":")
    return FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme)
        + colon
        + quote(rest, safe=string.punctuation)
    )
