"""Key and identifier expressions.

A ledger key (rma, lpn, job, so, sopo, po) is only followed when it is a real
value: the extracts fill unknown keys with placeholder text, and a placeholder
shared by thousands of rows would glue unrelated parts together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a key value as a placeholder (case-sensitive tests).
INVALID_KEY_TOKENS = ["?", "{", "Unknown", "u", "STOCK", "RDE RE", "stock", "NA"]

# Serial numbers that mean "no serial" once trimmed (besides the empty string).
JUNK_SERIALS = ["N/A", "None", "NONE", ".", "?"]

# Ledger columns that carry journey keys.
KEY_COLUMNS = ["rma", "lpn", "job", "so", "sopo", "po"]

BLANK = "{Blank}"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_key(c) -> Column:
    """True when the value is non-null and holds none of the placeholder tokens."""
    c = col_of(c)
    cond = c.isNotNull()
    for token in INVALID_KEY_TOKENS:
        cond = cond & ~F.contains(c, F.lit(token))
    return cond


def prime_of(c) -> Column:
    """Item prime: the text before the first '-', or the whole item."""
    return F.substring_index(col_of(c), "-", 1)


def strip_dot_zero(c) -> Column:
    """Undo one spreadsheet '.0' suffix on an identifier (``123.0`` -> ``123``)."""
    return F.regexp_replace(col_of(c), r"\.0$", "")


def is_usable_serial(c) -> Column:
    """A serial that identifies one physical part."""
    t = F.trim(col_of(c))
    return t.isNotNull() & (t != "") & ~t.isin(*JUNK_SERIALS)


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c != BLANK, c)


def is_present(c) -> Column:
    """Non-null and not the literal {Blank}."""
    c = col_of(c)
    return c.isNotNull() & (c != BLANK)


def has(c, text: str) -> Column:
    """Null-safe, case-sensitive substring test: null never matches."""
    return F.coalesce(F.contains(col_of(c), F.lit(text)), F.lit(False))


def unpivot_keys(df, columns: list[str], keep: list[str], valid_only: bool = True,
                 type_names: dict[str, str] | None = None):
    """One pass over ``df``: a row per (kept columns, key_type, key_value) for the listed key columns.

    ``type_names`` renames key types (column name to type name); with
    ``valid_only`` placeholder and null values are dropped, otherwise only nulls.
    """
    names = type_names or {}
    entries = F.array(*[F.struct(F.lit(names.get(c, c)).alias("key_type"), F.col(c).alias("key_value"))
                        for c in columns])
    long = df.select(*keep, F.explode(entries).alias("_k")).select(*keep, "_k.key_type", "_k.key_value")
    return long.where(is_valid_key("key_value") if valid_only else F.col("key_value").isNotNull())
