"""Reference implementations of the plans in DuckDB SQL."""

import re
from importlib.resources import files

_SQL_DIR = files("perigee.plans") / "sql"

# CTEs that queries can reference by name. Each must be listed after its dependencies.
_SHARED_CTES = (
    "feed_documents",
    "good_entries",
    "current_entries",
    "feed_approaches",
    "current_approaches",
    "delivered_entries",
    "checked_approaches",
    "valid_approaches",
    "kept_visits",
    "numbered_entries",
    "risk_documents",
    "checked_lookups",
    "valid_lookups",
    "latest_assessments",
    "stored_rows",
    "loaded_rows",
    "fetched_rows",
    "labelled_sizes",
)

# A `{template source}` placeholder expands to the named template with `{source}` substituted.
_TEMPLATE_PATTERN = re.compile(r"\{(\w+) (\w+)\}")


def has_sql(plan_name: str) -> bool:
    """Return whether the plan has a reference SQL query. Sketches and most models do not."""
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def build_sql(plan_name: str) -> str:
    """Build a single SELECT over the eight tables, which must be registered under their names."""
    query = _read_sql(plan_name)
    ctes: list[str] = []
    for cte_name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in [query, *ctes]):
            ctes.insert(
                0, f"{cte_name} AS MATERIALIZED (\n{_read_sql(f'shared/{cte_name}')})"
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _TEMPLATE_PATTERN.sub(_render_template, sql)


def _render_template(match: re.Match) -> str:
    template, source = match.groups()
    return _read_sql(f"templates/{template}").replace("{source}", source)
