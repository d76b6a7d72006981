"""Reference SQL definitions of job outputs, used as documentation and for testing with DuckDB.

Each ``sql`` directory defines the expected results of the adjacent code, favouring clarity over
scalability. In those files, ``{name}`` resolves to the result of ``name.sql`` and ``{today}`` to
the business date. ``{name a=b}`` resolves ``name`` with every reference to ``a`` replaced by ``b``.
"""

import re
from pathlib import Path

from nightfare.config import DEFAULT_RUN

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\{([a-z_]+)([^}]*)\}")


def load_sql_definition(name: str) -> str:
    """Load ``name.sql`` as a single self-contained query over the source tables."""
    ctes: dict[str, str] = {}
    result_alias = _resolve_placeholder(name, {"today": str(DEFAULT_RUN.today)}, ctes)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for sql, alias in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {result_alias}"


def _resolve_placeholder(
    name: str, overrides: dict[str, str], ctes: dict[str, str]
) -> str:
    """Resolve a placeholder to a date literal or CTE alias, adding required CTEs to ``ctes``."""
    if name == "today":
        return f"DATE '{overrides[name]}'"
    overrides = dict(overrides)
    name = overrides.pop(name, name)

    def resolve_match(match: re.Match) -> str:
        inline_overrides = dict(pair.split("=") for pair in match[2].split())
        return _resolve_placeholder(match[1], overrides | inline_overrides, ctes)

    sql = _PLACEHOLDER.sub(resolve_match, _FILES[name].read_text())
    return ctes.setdefault(sql, f"{name}_{len(ctes)}")
