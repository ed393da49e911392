"""WKT geometry text: coordinate normalisation and conversion to GeoJSON.

All work is done with Spark's string and higher-order functions, so it stays
inside whole-stage code generation.  Supported types are the line and point
families road exports use; the structure (parts, point order) is preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_number(num: Column, decimals: int) -> Column:
    """Round decimal text half away from zero; plain text, no trailing zeros."""
    # The scale holds the decimals of any double, so the text is rounded only once.
    rounded = F.round(num.try_cast("decimal(38,28)"), decimals).cast(f"decimal(38,{decimals})")
    # The decimal text always has `decimals` fraction digits, so trailing
    # zeros and then a bare point can be trimmed without a regex.  Zero has no
    # sign.  Inside transform() a value is computed anew wherever it is named,
    # so the text is named only once.
    return F.rtrim(F.rtrim(rounded.cast("string"), F.lit("0")), F.lit("."))


def wkt_type(wkt: Column) -> Column:
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def _body(wkt: Column) -> Column:
    """Text between the first `(` and the last `)`."""
    return F.regexp_extract(wkt, r"^[^(]*\((.*)\)\s*$", 1)


def _inner(wkt: Column) -> Column:
    """The body without the brackets around its first and last point."""
    return F.regexp_replace(_body(wkt), r"^\s*\(+|\)+\s*$", "")


def _split_parts(inner: Column) -> Column:
    return F.split(inner, r"\)\s*,\s*\(")


def _parts(wkt: Column) -> Column:
    """Array of point lists (`x y, x y`): the lines, points or rings of a geometry."""
    return _split_parts(_inner(wkt))


def normalise_wkt(wkt: Column, decimals: int = 6) -> Column:
    """Rewrite every coordinate rounded to `decimals` places in canonical spacing."""
    gtype = wkt_type(wkt)

    def fmt_point(p):
        nums = F.split(F.trim(p), r"\s+")
        return F.array_join(F.transform(nums, lambda n: _format_number(n, decimals)), " ")

    def fmt_part(part):
        return F.array_join(F.transform(F.split(part, r"\s*,\s*"), fmt_point), ", ")

    def bracketed(parts):
        return F.concat(F.lit("("), F.array_join(F.transform(parts, fmt_part), "), ("), F.lit(")"))

    polygons = F.split(_inner(wkt), r"\)\s*\)\s*,\s*\(\s*\(")
    body = (
        F.when(gtype.isin("MULTILINESTRING", "POLYGON"), bracketed(_parts(wkt)))
        .when(gtype == "MULTIPOLYGON", F.array_join(F.transform(
            polygons, lambda p: F.concat(F.lit("("), bracketed(_split_parts(p)), F.lit(")"))), ", "))
        .otherwise(F.array_join(F.transform(_parts(wkt), fmt_part), ", "))
    )
    has_body = wkt.contains("(")
    return F.when(wkt.isNull(), None).when(
        has_body, F.concat(gtype, F.lit(" ("), body, F.lit(")"))
    ).otherwise(F.trim(wkt))


def point_count(wkt: Column) -> Column:
    """Number of coordinate tuples in the geometry."""
    sizes = F.transform(_parts(wkt), lambda part: F.size(F.split(part, r"\s*,\s*")))
    return F.when(wkt.contains("("), F.aggregate(sizes, F.lit(0), lambda a, b: a + b)).otherwise(0)


def wkt_to_geojson(wkt: Column) -> Column:
    """GeoJSON geometry object text for a (multi)linestring or point WKT."""
    gtype = wkt_type(wkt)
    names = (
        F.when(gtype == "LINESTRING", "LineString")
        .when(gtype == "MULTILINESTRING", "MultiLineString")
        .when(gtype == "POINT", "Point")
        .when(gtype == "MULTIPOINT", "MultiPoint")
        .when(gtype == "POLYGON", "Polygon")
        .when(gtype == "MULTIPOLYGON", "MultiPolygon")
    )
    # Coordinates: "x y" -> "[x,y]", "(" -> "[", ")" -> "]".
    coords = F.regexp_replace(F.regexp_replace(wkt, r"^\s*[A-Za-z ]*?\s*(?=\()", ""),
                              r"(-?[0-9][0-9.eE+-]*)\s+(-?[0-9][0-9.eE+-]*)", "[$1,$2]")
    coords = F.regexp_replace(F.regexp_replace(coords, r"\(", "["), r"\)", "]")
    coords = F.regexp_replace(coords, r"\s*,\s*", ",")
    # A Point's coordinates are a single position, not a list of them.
    coords = F.when(gtype == "POINT", F.regexp_replace(coords, r"^\[(.*)\]$", "$1")).otherwise(coords)
    return F.when(
        wkt.isNotNull() & wkt.contains("("),
        F.concat(F.lit('{"type":"'), names, F.lit('","coordinates":'), coords, F.lit("}")),
    )


def geojson_to_wkt(geometry_json: Column) -> Column:
    """WKT text for a GeoJSON geometry object given as JSON text."""
    gtype = F.get_json_object(geometry_json, "$.type")
    coords = F.regexp_extract(geometry_json, r'"coordinates"\s*:\s*(\[.*\])', 1)
    names = (
        F.when(gtype == "LineString", "LINESTRING")
        .when(gtype == "MultiLineString", "MULTILINESTRING")
        .when(gtype == "Point", "POINT")
        .when(gtype == "MultiPoint", "MULTIPOINT")
        .when(gtype == "Polygon", "POLYGON")
        .when(gtype == "MultiPolygon", "MULTIPOLYGON")
    )
    body = F.regexp_replace(coords, r"\s+", "")
    body = F.regexp_replace(body, r"\[(-?[0-9][0-9.eE+-]*),(-?[0-9][0-9.eE+-]*)\]", "$1 $2")
    body = F.regexp_replace(F.regexp_replace(body, r"\[", "("), r"\]", ")")
    body = F.regexp_replace(body, ",", ", ")
    body = F.when(gtype == "Point", F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
    return F.when(names.isNotNull(), F.concat(names, F.lit(" "), body))


def wkt_to_geojson_rounded(wkt: Column, decimals: int = 6) -> Column:
    """GeoJSON geometry text straight from WKT, coordinates rounded in one pass."""
    gtype = wkt_type(wkt)

    def position(p):
        nums = F.split(F.trim(p), r"\s+")
        return F.concat(F.lit("["), F.array_join(F.transform(nums, lambda n: _format_number(n, decimals)), ","),
                        F.lit("]"))

    def part_json(part):
        return F.concat(F.lit("["), F.array_join(F.transform(F.split(part, r"\s*,\s*"), position), ","), F.lit("]"))

    parts = F.transform(_parts(wkt), part_json)
    first = F.element_at(parts, 1)
    coords = (
        F.when(gtype == "POINT", F.regexp_replace(first, r"^\[(.*)\]$", "$1"))
        .when(gtype == "LINESTRING", first)
        .when(gtype == "MULTILINESTRING", F.concat(F.lit("["), F.array_join(parts, ","), F.lit("]")))
    )
    names = (F.when(gtype == "LINESTRING", "LineString").when(gtype == "MULTILINESTRING", "MultiLineString")
             .when(gtype == "POINT", "Point"))
    simple = F.concat(F.lit('{"type":"'), names, F.lit('","coordinates":'), coords, F.lit("}"))
    # Polygons and point lists take the general (two-pass) path.
    return F.when(wkt.isNull() | ~wkt.contains("("), None).when(
        names.isNotNull(), simple).otherwise(wkt_to_geojson(normalise_wkt(wkt, decimals)))
