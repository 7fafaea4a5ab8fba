"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file beside the plan modules is named after the job it states
(names starting with ``_`` are shared sub-queries)
and reads views named after the input tables.  ``{{name}}`` includes another
statement as a sub-query, ``{{strip:col}}`` expands to removal of leading
and trailing white space (including no-break and other Unicode spaces) and
``{{code:expr}}`` to the stable code of a label.
Tests compare the Spark jobs with these statements on small data.
"""

from __future__ import annotations

import os
import re

_PLANS = os.path.join(os.path.dirname(__file__), "plans")
_STRIP = re.compile(r"\{\{strip:([^}]+)\}\}")
_INCLUDE = re.compile(r"\{\{(_?[a-z_]+)\}\}")
_CODE = re.compile(r"\{\{code:([^}]+)\}\}")
WHITE_SPACE = r"^[\s\pZ]+|[\s\pZ]+$"


def _raw() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_PLANS)):
        if name.endswith(".sql"):
            with open(os.path.join(_PLANS, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read().strip().rstrip(";")
    return out


def _expand(text: str, raw: dict[str, str], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("include nesting too deep")
    text = _STRIP.sub(lambda m: f"regexp_replace({m.group(1)}, '{WHITE_SPACE}', '', 'g')", text)
    text = _CODE.sub(lambda m: _code(m.group(1)), text)
    return _INCLUDE.sub(lambda m: _expand(raw[m.group(1)], raw, depth + 1), text)


def _code(label: str) -> str:
    """Stable code of a label: accents folded, runs of other characters as '-', long codes hashed."""
    base = (f"coalesce(nullif(regexp_replace(regexp_replace(upper(strip_accents({label})), '[^A-Z0-9]+', '-', 'g'), "
            f"'^-+|-+$', '', 'g'), ''), 'UNMAPPED')")
    return (f"(CASE WHEN length({base}) > 26 THEN substr({base}, 1, 19) || '-' || upper(substr(sha1({label}), 1, 6)) "
            f"ELSE {base} END)")


def oracle_sql() -> dict[str, str]:
    raw = _raw()
    # Files whose name starts with "_" are shared sub-queries, not statements of a job.
    return {name: _expand(text, raw) for name, text in raw.items() if not name.startswith("_")}
