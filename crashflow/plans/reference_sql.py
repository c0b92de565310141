"""Reference SQL of the analyses, for checking them with an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL what one job returns,
over the delivered tables registered as views under their own names.
The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files("crashflow.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
