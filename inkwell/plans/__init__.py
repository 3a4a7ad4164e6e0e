"""Business models, metrics, dashboards, checks and builds.

Each job comes in two forms: a pure function over DataFrames (named for what
it computes) and a job of ``(spark, root)`` that reads the raw tables under
``root`` and returns the result.  SQL files beside the modules state the
same results in plain SQL for cross-checking on small data.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_text(name: str) -> str:
    """The SQL statement of the cross-check named ``name`` (a ``.sql`` file in this folder)."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    """Names of every SQL cross-check shipped with the package."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
