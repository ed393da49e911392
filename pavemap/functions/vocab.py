"""Surface vocabularies and the strict surface classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# OSM `surface` values counted as paved (exact, case-sensitive).
PAVED = (
    "asphalt", "bricks", "chipseal", "cobblestone", "concrete", "concrete:lanes",
    "concrete:plates", "metal", "paved", "paving_stones", "sett",
    "unhewn_cobblestone", "wood",
)

# OSM `surface` values counted as unpaved (exact, case-sensitive).
UNPAVED = (
    "compacted", "dirt", "earth", "fine_gravel", "grass", "grass_paver", "gravel",
    "ground", "ice", "metal_grid", "mud", "pebblestone", "rock", "salt", "sand",
    "shells", "snow", "unpaved", "woodchips",
)

CLASSES = ("paved", "unpaved")


def surface_class(surface: Column) -> Column:
    """`paved`, `unpaved` or NULL for a raw surface tag; the match is exact."""
    return (
        F.when(surface.isin(*PAVED), F.lit("paved"))
        .when(surface.isin(*UNPAVED), F.lit("unpaved"))
    )


def loose_surface_class(surface: Column) -> Column:
    """Class of the tag after trimming spaces/tabs and lower-casing."""
    cleaned = F.lower(F.regexp_replace(surface, r"^[ \t]+|[ \t]+$", ""))
    return surface_class(cleaned)


def sql_list(values) -> str:
    """Render a vocabulary as a SQL IN-list."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
