"""Load the reference SQL definitions (DuckDB dialect) stored alongside the Spark code.

Each ``.sql`` file defines one result as simply as possible, without regard for scalability, and
the tests compare the Spark output against it. A first line such as
``-- uses: stg_orders, fact_orders`` declares the other definitions that it queries as tables.
"""

from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_definition_files(*extra_folders: Path) -> dict[str, Path]:
    """Map definition names to the SQL files in this package and any extra folders."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def load_definition(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Return a definition as one query over a dataset's tables, with its dependencies as CTEs."""
    files = find_definition_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
