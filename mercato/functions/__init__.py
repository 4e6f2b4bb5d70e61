"""Column functions: each takes and returns a ``Column`` and stays inside the JVM,
except :func:`strip_accents`, which needs Unicode decomposition and runs as an Arrow UDF."""

from mercato.functions.text import (
    clean_city,
    is_lowercase,
    normalize_text,
    replace_whole,
    strip_accents,
    strip_unicode_space,
    zero_pad,
)
from mercato.functions.time import (
    days_between,
    elapsed_days,
    haversine_km,
    hours_between,
    month_bucket,
    parse_timestamp,
)

__all__ = [
    "clean_city",
    "days_between",
    "elapsed_days",
    "haversine_km",
    "hours_between",
    "is_lowercase",
    "month_bucket",
    "normalize_text",
    "parse_timestamp",
    "replace_whole",
    "strip_accents",
    "strip_unicode_space",
    "zero_pad",
]
