"""Country keys: tokens in free text and codes in export file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road export member names: `hotosm_<code>_roads_lines_...`.
ROAD_FILE_PATTERN = r"^hotosm_(.*?)_roads_lines_"
ROAD_FILE_SUFFIX = r"(?i)\.(geojson|gpkg|shp|kml)\z"


def country_tokens(text: Column) -> Column:
    """Distinct maximal A-Z runs of the upper-cased text (NULL text: empty)."""
    return F.coalesce(
        F.array_distinct(F.regexp_extract_all(F.upper(text), F.lit("[A-Z]+"), 0)),
        F.array().cast("array<string>"),
    )


def is_road_file(name: Column) -> Column:
    """Case-sensitive `hotosm_` prefix, vector suffix in any case, `_roads_lines_`."""
    return (
        name.startswith("hotosm_")
        & name.rlike(ROAD_FILE_SUFFIX)
        & name.rlike(ROAD_FILE_PATTERN)
    )


def road_file_country(name: Column) -> Column:
    """Upper-cased country code of a road file name, NULL for other names."""
    return F.when(is_road_file(name), F.upper(F.regexp_extract(name, ROAD_FILE_PATTERN, 1)))


def road_file_format(name: Column) -> Column:
    """Lower-cased extension of a road file name without the dot."""
    return F.lower(F.regexp_extract(name, ROAD_FILE_SUFFIX, 1))
