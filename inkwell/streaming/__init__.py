"""Structured Streaming versions of the incremental reports.

Each job reads a raw table as a stream, keeps its progress in a checkpoint
folder (so a restarted run resumes without losing or double counting rows),
accepts rows in any order, however late, and stores one summary per micro-batch
through ``foreachBatch``.
"""

import os as _os

_HERE = _os.path.dirname(__file__)


def sql_text(name: str) -> str:
    """The SQL statement restating the final result of the streaming job ``name``."""
    with open(_os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in _os.listdir(_HERE) if f.endswith(".sql"))
