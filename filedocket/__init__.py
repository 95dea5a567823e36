"""PySpark library that selects which uploaded files to load next, using only file metadata.

Jobs are defined in :mod:`filedocket.plans` and :mod:`filedocket.streaming`. They are composed from
the DataFrame transformations in :mod:`filedocket.operators`.
"""

from filedocket.rules import Rules
from filedocket.schemas import SchemaError
from filedocket.session import build_session
from filedocket.sinks.table import read_table

__all__ = ["Rules", "SchemaError", "build_session", "read_table"]
