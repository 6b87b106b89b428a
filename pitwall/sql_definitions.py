"""Reference SQL definitions that specify each query's result independently of its Spark implementation.

A definition is a DuckDB query stored in `sql/<name>.sql` next to the Spark code. It reads the input
tables as views. The directive `-- uses: a, b = c(a)` adds two CTEs: definition `a`, and definition `c`
aliased as `b`, with `a` substituted for its `$rows` placeholder.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _FILES


def render_definition(name: str, source_table: str = "") -> str:
    """Render the named definition as a self-contained SQL statement."""
    return expand_definitions(_FILES[name].read_text().replace("$rows", source_table))


def expand_definitions(sql: str) -> str:
    """Inline the definitions listed in the statement's `-- uses:` directive as CTEs."""
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if uses_match is None:
        return sql
    dependencies = re.findall(r"(\w+)(?: = (\w+)\((\w+)\))?", uses_match[1])
    ctes = ",\n".join(
        f"{alias} AS (\n{render_definition(name or alias, source)})"
        for alias, name, source in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
