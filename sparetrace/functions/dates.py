"""Date parsing for spreadsheet exports with mixed date formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def _ymd_to_date(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_mixed_date(c) -> Column:
    """Parse MM/DD/YYYY, M/D/YYYY, M/D/YY or YYYY-MM-DD text to a date.

    Two-digit years 69-99 mean 19xx and 00-68 mean 20xx.  Anything else,
    including impossible dates such as 02/30/2021, gives null.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    us_m = F.regexp_extract(s, _US, 1).try_cast("int")
    us_d = F.regexp_extract(s, _US, 2).try_cast("int")
    us_y_text = F.regexp_extract(s, _US, 3)
    us_y_raw = us_y_text.try_cast("int")
    us_y = (F.when(F.length(us_y_text) == 4, us_y_raw)
            .when(us_y_raw >= 69, us_y_raw + 1900)
            .otherwise(us_y_raw + 2000))
    iso_y = F.regexp_extract(s, _ISO, 1).try_cast("int")
    iso_m = F.regexp_extract(s, _ISO, 2).try_cast("int")
    iso_d = F.regexp_extract(s, _ISO, 3).try_cast("int")
    return (F.when(s.rlike(_US), _ymd_to_date(us_y, us_m, us_d))
            .when(s.rlike(_ISO), _ymd_to_date(iso_y, iso_m, iso_d)))
