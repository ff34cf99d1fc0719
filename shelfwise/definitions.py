"""Reference queries in DuckDB SQL, which the tests use to validate the Spark jobs' results.

They are stored in the ``sql`` directories next to the jobs. Each file is one query over the stored tables, written for
clarity rather than scale. A ``-- uses: a, b`` line declares dependencies on other files, which it can query by name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    return set(_FILES)


def load_definition(name: str) -> str:
    """Load the named query with its dependencies resolved."""
    return resolve_dependencies(_FILES[name].read_text(encoding="utf-8"))


def resolve_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in names.split(", "):
                if name not in dependencies:
                    body = _FILES[name].read_text(encoding="utf-8")
                    collect_dependencies(body)
                    dependencies[name] = body

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
