"""Text helpers: blanks, lenient typing and feed paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.time import col_

_INT_PATTERN = r"^[+-]?[0-9]+$"


def blank_to_null(c) -> Column:
    """NULL for NULL or '' (a falsy-text fallback helper)."""
    c = col_(c)
    return F.when(c != "", c)


def first_present(*cols) -> Column:
    """First argument that is neither NULL nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def lenient_int(c, default=None) -> Column:
    """Trimmed text as an integer; ``default`` when blank or not an integer."""
    t = F.trim(col_(c))
    value = F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(int(default)))


def lenient_double(c) -> Column:
    """Trimmed text as a number; NULL when blank or not a number."""
    t = F.trim(col_(c))
    return F.when(t != "", t.try_cast("double"))


def agency_from_path(path) -> Column:
    """Path segment right after 'gtfs/', else 'UNKNOWN'."""
    seg = F.regexp_extract(col_(path), r"gtfs/([^/]+)", 1)
    return F.when(seg != "", seg).otherwise(F.lit("UNKNOWN"))


def load_day_from_path(path) -> Column:
    """The yyyy/mm/dd folder date following the agency segment, else NULL."""
    m = F.regexp_extract(col_(path), r"gtfs/[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.when(m != "", F.try_to_date(m, "yyyy/MM/dd"))


def key_part(c) -> Column:
    """Text of a key part with NULL written as ''."""
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def join_key(*cols, sep: str = "_") -> Column:
    return F.concat_ws(sep, *[key_part(c) for c in cols])
