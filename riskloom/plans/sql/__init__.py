"""Reference implementations of the jobs, written in DuckDB SQL over the input tables.

The tests compare each job's output with its SQL statement. The statements favor readability over performance and share
no code with the jobs. A first line of ``-- uses: a, b`` makes other statements available as tables, and
``${name}`` inlines the text of another statement.
"""

from importlib.resources import files
from string import Template

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies prepended as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        dependencies, body = _read_sql_file(cte_name)
        for dependency in dependencies:
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{body})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> tuple[list[str], str]:
    text = files(__name__).joinpath(f"{name}.sql").read_text()
    dependencies = []
    if text.startswith(_USES_DIRECTIVE):
        header, _, text = text.partition("\n")
        dependencies = header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
    template = Template(text)
    return dependencies, template.substitute(
        {
            identifier: _read_sql_file(identifier)[1]
            for identifier in template.get_identifiers()
        }
    )
