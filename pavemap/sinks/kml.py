"""KML writer: one Placemark per row, attributes as ExtendedData fields.

Placemark text is assembled JVM-side (XML-escaped), then streamed into one
file per name by the shared task-side file writer.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavemap.functions.wkt import _parts, wkt_type
from pavemap.runtime import ensure_on_executors
from pavemap.sinks.files import AtomicFile, commit_staged, filesystem, new_staging_dir, task_attempt_tag
from pavemap.sinks.geojson import _ARROW_MANIFEST, MANIFEST_SCHEMA, ROAD_PROPERTIES

HEADER = ('<?xml version="1.0" encoding="utf-8" ?>\n'
          '<kml xmlns="http://www.opengis.net/kml/2.2">\n<Document>\n')
FOOTER = "</Document>\n</kml>\n"


def xml_escape(c: Column) -> Column:
    out = F.regexp_replace(c, "&", "&amp;")
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.regexp_replace(out, a, b)
    return out


def _data(name: Column, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(
        F.lit('<Data name="'), xml_escape(name), F.lit('"><value>'), xml_escape(value), F.lit("</value></Data>")))


def _coords(part: Column) -> Column:
    pts = F.transform(F.split(F.trim(part), r"\s*,\s*"),
                      lambda p: F.regexp_replace(F.trim(p), r"\s+", ","))
    return F.concat(F.lit("<LineString><coordinates>"), F.array_join(pts, " "), F.lit("</coordinates></LineString>"))


def kml_geometry(wkt: Column) -> Column:
    parts = F.transform(_parts(wkt), _coords)
    multi = wkt_type(wkt) == "MULTILINESTRING"
    return F.when(wkt.isNull() | ~wkt.contains("("), F.lit("")).when(
        multi, F.concat(F.lit("<MultiGeometry>"), F.array_join(parts, ""), F.lit("</MultiGeometry>"))
    ).otherwise(F.array_join(parts, ""))


def placemark(fid: Column, props, tags: Column, wkt: Column) -> Column:
    fixed = [_data(F.lit(k), F.col(k)) for k in props]
    extra = F.array_join(F.transform(F.map_entries(tags), lambda e: F.coalesce(
        _data(e["key"], e["value"]), F.lit(""))), "")
    return F.concat(
        F.lit('<Placemark id="'), fid.cast("string"), F.lit('"><ExtendedData>'),
        F.concat_ws("", *fixed), extra, F.lit("</ExtendedData>"), kml_geometry(wkt), F.lit("</Placemark>"))


def _writer(staging):
    def write(batches):
        fs, base = filesystem(staging)
        attempt = task_attempt_tag()
        st = {"name": None}

        def close():
            st["out"].stream.write(FOOTER.encode())
            st["out"].commit()
            country, part = st["key"]
            return {"country": country, "part": part, "file_name": st["name"], "features": st["n"]}

        for batch in batches:
            d = batch.to_pydict()
            done = []
            for name, country, part, line in zip(d["file_name"], d["country"], d["part"], d["line"]):
                if name != st["name"]:
                    if st["name"] is not None:
                        done.append(close())
                    st.update(name=name, key=(country, part), n=0, out=AtomicFile(fs, f"{base}/{name}", attempt))
                    st["out"].stream.write(HEADER.encode())
                st["out"].stream.write(line.encode() + b"\n")
                st["n"] += 1
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=_ARROW_MANIFEST)
        if st["name"] is not None:
            yield pa.RecordBatch.from_pylist([close()], schema=_ARROW_MANIFEST)

    return write


def write_road_files(roads: DataFrame, out_dir: str) -> DataFrame:
    """Write road rows as KML, one file per `source_file`, Placemark id = fid."""
    spark = roads.sparkSession
    ensure_on_executors(spark)
    lines = roads.select(
        "country", F.lit(None).cast("int").alias("part"), F.col("source_file").alias("file_name"),
        placemark(F.col("fid"), ROAD_PROPERTIES, F.col("tags"), F.col("geometry")).alias("line"), "fid")
    staging = new_staging_dir(out_dir)
    arranged = lines.repartition("file_name").sortWithinPartitions("file_name", "fid")
    manifest = arranged.mapInArrow(_writer(staging), MANIFEST_SCHEMA).collect()
    commit_staged(out_dir, staging, [r["file_name"] for r in manifest])
    return spark.createDataFrame([r.asDict() for r in manifest], MANIFEST_SCHEMA)
