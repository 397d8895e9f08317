"""DuckDB SQL reference implementations of the jobs with default settings.

The tests compare each job with its query, and analysts can run a query on a sample without Spark.
Queries read the raw tables as views. In a SQL template, ``$name`` refers to the result of
``name.sql``, and ``$name(x)`` expands one of the macros below.
"""

from __future__ import annotations

import re
from importlib import resources

from floodpulse.functions.text import MISSING_TOKENS
from floodpulse.settings import PRIMARY_CARE_MARKERS

_SPACE = r"[\pZ\t\n\v\f\r\x85]+"

# SQL macros: ``$name(x)`` expands to the named expression, with ``@`` replaced by ``x``.
_EXPRESSIONS = {
    "stripped": f"regexp_replace(@, '^{_SPACE}|{_SPACE}$', '', 'g')",
    "code": "nullif($stripped(@), '')",
    "padded": "lpad($code(@), greatest(length($code(@)), 7)::INTEGER, '0')",
    "decimal": (
        r"TRY_CAST(regexp_extract($stripped(@), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
        " AS DOUBLE)"
    ),
    "number": "CASE WHEN isfinite($decimal(@)) THEN $decimal(@) END",
    "day": (
        r"CASE WHEN regexp_full_match(@, '\d{8}') AND @[1:4] BETWEEN '1678' AND '2261'"
        " THEN try_strptime(@, '%Y%m%d')::DATE END"
    ),
    "period_month": (
        r"CASE WHEN regexp_matches($stripped(@), '^\d{4}(0[1-9]|1[0-2])')"
        " AND $stripped(@)[1:4] BETWEEN '1678' AND '2261'"
        " THEN $stripped(@)[1:4] || '-' || $stripped(@)[5:6] END"
    ),
    "first_day": "(@ || '-01')::DATE",
    "season": "CASE WHEN month(@) BETWEEN 7 AND 11 THEN 'Vazante' ELSE 'Cheia' END",
    "is_marker": f"@ IN {PRIMARY_CARE_MARKERS}",
    "present": f"CASE WHEN @ NOT IN {MISSING_TOKENS} THEN @ END",
    # DuckDB also accepts trailing commas, NaN and Infinity, so check for those outside strings.
    "is_json": (
        r"""coalesce(json_valid(@) AND NOT regexp_matches(regexp_replace(@, '"([^"\\]|\\.)*"',"""
        r""" '0', 'g'), ',\s*[\]}]|(?i)nan|inf'), false)"""
    ),
    "json_text": "CASE WHEN json_type((@)) = 'VARCHAR' THEN json_extract_string((@), '$') END",
}

_CALL = re.compile(r"\$(\w+)\(([^()]*)\)")
_RELATION = re.compile(r"\$(\w+)")


def statement(name: str) -> str:
    """Return the rendered SQL of ``name.sql``."""
    return render_sql(_read_sql_file(name))


def render_sql(text: str) -> str:
    """Render a SQL template by expanding macros and adding ``$name`` relations as CTEs."""
    ctes: dict[str, str] = {}

    def resolve(sql: str) -> str:
        while _CALL.search(sql):
            sql = _CALL.sub(
                lambda match: _EXPRESSIONS[match[1]].replace("@", match[2]), sql
            )
        for name in _RELATION.findall(sql):
            if name not in ctes:
                ctes[name] = resolve(_read_sql_file(name))
        return _RELATION.sub(r"\1", sql)

    query = resolve(text)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
