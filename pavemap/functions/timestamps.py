"""Lenient catalog timestamp parsing.

Accepts `yyyy-M-dTH:m:s` with an optional `.` and 1 to 6 fraction digits and
nothing else; zone suffixes, a space separator or any other text give NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CATALOG_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,6})?\z"


def parse_catalog_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a catalog `created` value, NULL unless it parses."""
    def part(i):
        return F.regexp_extract(text, CATALOG_TIME, i).try_cast("int")

    frac = F.regexp_extract(text, CATALOG_TIME, 7)
    seconds = F.concat(F.regexp_extract(text, CATALOG_TIME, 6), F.when(frac == "", "").otherwise(frac))
    ok = text.rlike(CATALOG_TIME) & (part(6) < 60)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                 seconds.try_cast("decimal(16,6)")),
    )
