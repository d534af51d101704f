"""Equivalent DuckDB queries stored alongside the jobs, used for testing and documentation."""

from pathlib import Path


def load_equivalent_sql() -> dict[str, str]:
    """Return the contents of each ``.sql`` file in the package, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }
