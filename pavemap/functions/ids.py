"""OSM identifier parsing.

Predictions and OSM elements spell ids as `way/123`; road exports carry the
bare number as text, sometimes dirty (`123.0`, ` 123`, `bad`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prediction_id(osm_id: Column) -> Column:
    """Digits after the final `/` when they end the text, as BIGINT; else NULL."""
    digits = F.regexp_extract(osm_id, r"/([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def road_id(osm_id: Column) -> Column:
    """Road id: text trimmed of spaces, digits with an optional `.0`, as BIGINT."""
    trimmed = F.trim(osm_id.cast("string"))
    digits = F.regexp_extract(trimmed, r"^([0-9]+)(\.0)?\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def id_kind(osm_id: Column) -> Column:
    """Text before the first `/` (`way`, `relation`, ...)."""
    return F.substring_index(osm_id, "/", 1)


def way_key(numeric_id: Column) -> Column:
    """`123` -> `way/123`, built from the integer so no `.0` can creep in."""
    return F.concat(F.lit("way/"), numeric_id.cast("string"))
