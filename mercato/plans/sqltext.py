"""Helpers that spell the library's column rules in DuckDB SQL, for reference queries that
restate a job's result over the raw tables."""

from __future__ import annotations

# Python's str.strip() blanks: Unicode White_Space plus ASCII separators 0x1C-0x1F.
_BLANKS = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
           0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLANKS_SQL = " || ".join(f"chr({c})" for c in _BLANKS)


def pad(c: str, width: int = 5) -> str:
    return f"CASE WHEN length({c}) >= {width} THEN {c} ELSE lpad({c}, {width}, '0') END"


def norm(c: str) -> str:
    return f"lower(trim({c}, {BLANKS_SQL}))"


def accents(c: str) -> str:
    # DuckDB keeps the ordinal indicators that NFKD folds to letters.
    return f"strip_accents(replace(replace({c}, 'º', 'o'), 'ª', 'a'))"


def ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def mapping(c: str, pairs: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"CASE {whens} ELSE {c} END"


def floor_days(start: str, end: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


def frac_days(start: str, end: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 86400000000.0)"


def frac_hours(start: str, end: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 3600000000.0)"


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
