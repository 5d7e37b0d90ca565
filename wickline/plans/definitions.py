"""Reference implementations of the jobs in plain DuckDB SQL. The tests compare each job's output against them.

`sql/<job>.sql` reads the input tables as views. A `$name` placeholder expands to the contents of `sql/<name>.sql` or
`sql/shared/<name>.sql`.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definitions(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the fully expanded SQL of every job with a file in `sql_dir`, keyed by job name."""
    return {path.stem: _expand_includes(path) for path in sorted(sql_dir.glob("*.sql"))}


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        shared_path = SQL_FOLDER / "shared" / f"{match[1]}.sql"
        return _expand_includes(
            shared_path if shared_path.exists() else SQL_FOLDER / shared_path.name
        )

    return re.sub(
        r"\$([a-z_]+)", resolve_include, path.read_text(encoding="utf-8").strip()
    )
