"""DuckDB statements that say independently what the queries return. The tests compare the two.

`sql/<module>/<query>.sql` belongs to the query of that name in `<module>.py`, and `sql/shared` holds the steps that
several statements need. A first line `-- uses: a, b` brings other files in as common table expressions.
"""

from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _read_sql_files() -> dict[str, str]:
    folders = files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    """The named file's text, after those of all the files it needs."""
    text, steps = _read_sql_files()[name], {}
    if text.startswith(_DEPENDENCY_PREFIX):
        header, _, text = text.partition("\n")
        for used in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
            steps |= _resolve_dependencies(used.strip())
    return steps | {name: text}


def has_statement(name: str) -> bool:
    """Whether there is a SQL file of that name."""
    return name in _read_sql_files()


def build_statement(name: str) -> str:
    """The named SQL file as one self-contained statement over the input tables."""
    steps = ",\n".join(
        f"{step} AS (\n{text})" for step, text in _resolve_dependencies(name).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
