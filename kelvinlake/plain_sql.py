"""Reference DuckDB SQL for each job, used by the tests to verify results.

A job's query is stored in ``NAME.sql`` next to its code. It references the input tables by name
and may use the layers defined in ``plans/layers.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_LAYERS_SQL_PATH = _PACKAGE_DIR / "plans" / "layers.sql"


def prepend_layer_definitions(statement: str) -> str:
    """Return ``statement`` prefixed with the shared layer definitions."""
    return (
        f"{_LAYERS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    )


def load_sql_statements() -> dict[str, str]:
    """Load the complete SQL statement for each job that has one, keyed by job name."""
    sql_paths = sorted(
        path for path in _PACKAGE_DIR.glob("*/*.sql") if path != _LAYERS_SQL_PATH
    )
    return {
        path.stem: prepend_layer_definitions(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
