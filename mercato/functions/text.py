"""Text repairs for codes and names."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.column import Column as _Column
from pyspark.sql.types import StringType

ColumnOrName = Column | str

# Characters that Python's str.strip() removes: every Unicode White_Space character plus the
# ASCII information separators 0x1C-0x1F, which Python also treats as blanks.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c: ColumnOrName) -> Column:
    return c if isinstance(c, _Column) else F.col(c)


def zero_pad(c: ColumnOrName, width: int = 5) -> Column:
    """Left-pad a code with ``0`` to ``width`` characters; longer values are kept whole and
    null stays null (``lpad`` alone would truncate ``123456`` to ``12345``)."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def strip_unicode_space(c: ColumnOrName) -> Column:
    """Trim every kind of Unicode blank (tabs, no-break spaces, ...) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_text(c: ColumnOrName) -> Column:
    """Trim Unicode blanks at both ends and lower-case; null stays null."""
    return F.lower(strip_unicode_space(c))


def _strip_accents_value(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def _strip_accents_udf(s: pd.Series) -> pd.Series:
    # Names repeat heavily, so each Arrow batch decomposes only its distinct values.
    codes, uniques = pd.factorize(s, use_na_sentinel=True)
    if len(uniques) == 0:
        return pd.Series([None] * len(s), dtype=object)
    cleaned = pd.Series([_strip_accents_value(u) for u in uniques], dtype=object)
    out = cleaned.reindex(codes).reset_index(drop=True)
    out[codes < 0] = None
    return out


def strip_accents(c: ColumnOrName) -> Column:
    """NFKD-decompose and drop combining marks: ``são`` becomes ``sao`` and ``º`` becomes ``o``,
    while ``ł`` and ``£`` are kept. Null stays null.

    Spark has no Unicode normalization function, so this is the one repair that leaves the
    JVM, as an Arrow-batched UDF that decomposes each distinct value of a batch once."""
    return _strip_accents_udf(_col(c))


def replace_whole(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping`` in one pass; other values are unchanged."""
    c = _col(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def clean_city(c: ColumnOrName, fixes: Mapping[str, str] | None = None) -> Column:
    """Normalize a city name (trim, lower-case, strip accents), then expand known abbreviations."""
    return replace_whole(strip_accents(normalize_text(c)), fixes or {})


def is_lowercase(c: ColumnOrName) -> Column:
    """Python's ``str.islower``: at least one cased letter and no upper- or title-case letter.
    Null for a null input."""
    c = _col(c)
    return (c == F.lower(c)) & (c != F.upper(c))
