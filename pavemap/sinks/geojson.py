"""GeoJSON export: one FeatureCollection per country or per numbered part.

Feature text (properties, geometry) is built JVM-side with `to_json` and
string functions; Python only streams finished lines into files, so memory per
task stays bounded however large the file is.
"""

import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pavemap.functions.wkt import wkt_to_geojson, wkt_to_geojson_rounded
from pavemap.operators.enrich import EXPORT_COLUMNS
from pavemap.runtime import ensure_on_executors
from pavemap.sinks.files import AtomicFile, commit_staged, filesystem, new_staging_dir, task_attempt_tag

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

MANIFEST_SCHEMA = "country string, part int, file_name string, features bigint"

# Deflate level for zipped exports: level 1 compresses several times faster
# than the default 6 for a modestly larger file.
ZIP_LEVEL = 1

WGS84 = "EPSG:4326"


def properties_json(fixed_cols, tags: Column = None) -> Column:
    """JSON object of the fixed columns (NULL as null) followed by the tag entries.

    A tag named like a fixed column is written as `tag:<name>`.
    """
    fixed = F.to_json(F.struct(*[F.col(c) for c in fixed_cols]), JSON_OPTIONS)
    if tags is None:
        return fixed
    plain = F.map_filter(tags, lambda k, v: ~k.isin(*fixed_cols))
    clashing = F.transform_keys(F.map_filter(tags, lambda k, v: k.isin(*fixed_cols)),
                                lambda k, v: F.concat(F.lit("tag:"), k))
    merged = fixed
    for extra in (plain, clashing):
        joined = F.concat(F.regexp_replace(merged, r"\}$", ""), F.lit(","),
                          F.regexp_replace(F.to_json(extra, JSON_OPTIONS), r"^\{", ""))
        merged = F.when(F.size(extra) > 0, joined).otherwise(merged)
    return merged


def feature_line(props: Column, wkt: Column, decimals=6, feature_id: Column = None) -> Column:
    """One GeoJSON Feature as text; geometry rounded to `decimals` (None keeps text)."""
    gj = wkt_to_geojson(wkt) if decimals is None else wkt_to_geojson_rounded(wkt, decimals)
    gj = F.coalesce(gj, F.lit("null"))
    head = F.lit('{"type":"Feature",')
    if feature_id is not None:
        head = F.concat(head, F.lit('"id":'), feature_id.cast("string"), F.lit(","))
    return F.concat(head, F.lit('"properties":'), props, F.lit(',"geometry":'), gj, F.lit("}"))


def _header(name: str, crs: str) -> str:
    urn = "urn:ogc:def:crs:OGC:1.3:CRS84" if crs in (None, WGS84) else f"urn:ogc:def:crs:EPSG::{crs.split(':')[1]}"
    return ('{"type":"FeatureCollection","name":"' + name + '",'
            '"crs":{"type":"name","properties":{"name":"' + urn + '"}},'
            '"features":[\n')


def _file_writer(staging: str, zipped: bool):
    """mapInArrow function: rows sorted by file_name -> one file per name."""

    def write(batches):
        fs, base = filesystem(staging)
        attempt = task_attempt_tag()
        state = {"name": None, "out": None, "zip": None, "member": None, "n": 0, "key": None}

        def open_file(name, key, crs):
            final = f"{base}/{name}.zip" if zipped else f"{base}/{name}"
            out = AtomicFile(fs, final, attempt)
            state.update(name=name, out=out, n=0, key=key)
            if zipped:
                zf = zipfile.ZipFile(out.stream, "w", compression=zipfile.ZIP_DEFLATED, compresslevel=ZIP_LEVEL)
                state["zip"] = zf
                state["member"] = zf.open(name, "w", force_zip64=True)
                sink = state["member"]
            else:
                sink = out.stream
            stem = name.rsplit(".", 1)[0]
            sink.write(_header(stem, crs).encode())

        def sink():
            return state["member"] if zipped else state["out"].stream

        def close_file():
            sink().write(b"\n]}\n")
            if zipped:
                state["member"].close()
                state["zip"].close()
            state["out"].commit()
            country, part = state["key"]
            fname = state["name"] + (".zip" if zipped else "")
            return {"country": country, "part": part, "file_name": fname, "features": state["n"]}

        done = []
        try:
            for batch in batches:
                names = batch.column("file_name").to_pylist()
                countries = batch.column("country").to_pylist()
                parts = batch.column("part").to_pylist()
                lines = batch.column("line").to_pylist()
                systems = batch.column("crs").to_pylist()
                i = 0
                while i < len(names):
                    # Rows arrive sorted by file: write each run of one file at once.
                    j = i
                    while j < len(names) and names[j] == names[i]:
                        j += 1
                    if names[i] != state["name"]:
                        if state["name"] is not None:
                            done.append(close_file())
                        open_file(names[i], (countries[i], parts[i]), systems[i])
                    text = ",\n".join(lines[i:j])
                    sink().write(((",\n" if state["n"] else "") + text).encode())
                    state["n"] += j - i
                    i = j
                if done:
                    yield pa.RecordBatch.from_pylist(done, schema=_ARROW_MANIFEST)
                    done = []
            if state["name"] is not None:
                yield pa.RecordBatch.from_pylist([close_file()], schema=_ARROW_MANIFEST)
        except BaseException:
            if state["out"] is not None:
                try:
                    state["out"].abort()
                except Exception:
                    pass
            raise

    return write


_ARROW_MANIFEST = pa.schema([("country", pa.string()), ("part", pa.int32()),
                             ("file_name", pa.string()), ("features", pa.int64())])


def assign_parts(df: DataFrame, max_features: int, order_cols) -> DataFrame:
    """Add `part` (1..k, NULL when a country fits in one file) with at most
    `max_features` rows per part.

    Rows get an exact position within their country without a per-country
    window: rows are spread over hash buckets, each bucket is numbered by a
    window over (country, bucket) and shifted by the sizes of the buckets
    before it (a small per-bucket count).  Bucket count grows with the
    country so no window group is large.
    """
    counts = df.groupBy("country").count()
    buckets = F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(max_features))).cast("long")
    with_b = (
        df.join(counts.select("country", F.col("count").alias("_n"), buckets.alias("_nb")), "country")
        .withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.col("_nb")))
    )
    sizes = with_b.groupBy("country", "_bucket").agg(F.count(F.lit(1)).alias("_bs"))
    offs = sizes.withColumn(
        "_off", F.sum("_bs").over(Window.partitionBy("country").orderBy("_bucket")) - F.col("_bs")
    ).select("country", "_bucket", "_off")
    rn = F.row_number().over(Window.partitionBy("country", "_bucket").orderBy(*order_cols))
    pos = with_b.join(offs, ["country", "_bucket"]).withColumn("_pos", F.col("_off") + rn - 1)
    part = F.when(F.col("_n") > max_features, (F.floor(F.col("_pos") / max_features) + 1).cast("int"))
    return pos.withColumn("part", part).drop("_bucket", "_nb", "_off", "_pos", "_n")


def _parts_by_system(df: DataFrame) -> DataFrame:
    """Add `part`: 1, 2, ... by coordinate system where a country has several, else NULL."""
    df = df.withColumn("crs", F.coalesce("crs", F.lit(WGS84)))
    systems = df.select("country", "crs").distinct()
    ranked = systems.withColumn("number", F.row_number().over(Window.partitionBy("country").orderBy("crs")))
    several = F.max("number").over(Window.partitionBy("country")) > 1
    parts = ranked.select("country", "crs", F.when(several, F.col("number")).alias("part"))
    return df.join(parts, ["country", "crs"])


def write_feature_files(lines: DataFrame, out_dir: str, zipped: bool, sort_cols=()) -> DataFrame:
    """Write rows (country, part, file_name, line, and perhaps crs) as one file per file_name.

    Returns the manifest (country, part, file_name, features).  The export is
    committed only after every file is written; a failure fails the job.
    """
    spark = lines.sparkSession
    ensure_on_executors(spark)
    staging = new_staging_dir(out_dir)
    if "crs" not in lines.columns:
        lines = lines.withColumn("crs", F.lit(WGS84))
    arranged = lines.repartition("file_name").sortWithinPartitions("file_name", *sort_cols)
    manifest = arranged.mapInArrow(_file_writer(staging, zipped), MANIFEST_SCHEMA).collect()
    commit_staged(out_dir, staging, [r["file_name"] for r in manifest])
    return spark.createDataFrame([r.asDict() for r in manifest], MANIFEST_SCHEMA)


def export_countries(df: DataFrame, out_dir: str, prefix: str, zipped: bool = True,
                     max_features: int = None, prop_cols=EXPORT_COLUMNS, decimals=6) -> DataFrame:
    """Export rows as `<prefix>_<cc>_roadsurface_lines[_<part>].geojson` files.

    Properties are `prop_cols` (NULL written as null) then each `tags` entry;
    geometry is rounded to `decimals` places (None keeps the stored text).
    Without `max_features` each country is one file; with it, countries with
    more rows are split into numbered parts of at most that many features.
    Rows may have a `crs` (`EPSG:<code>`), which their file then declares.  A file has only one, so a country with
    several gets a numbered part for each; this can't be combined with `max_features`.
    """
    if max_features and "crs" in df.columns:
        raise ValueError("rows with coordinate systems are exported without max_features")
    cc = F.lower(F.col("country"))
    order = [c for c in ("source_file", "fid", "osm_id", "road_osm_id", "osm_id_original")
             if c in df.columns]
    rows_dir = None
    if max_features:
        # Give every row a stable id in a written table first: identical copies
        # then still spread over buckets, and every pass sees the same ids.
        rows_dir = new_staging_dir(out_dir)
        df.withColumn("_rid", F.monotonically_increasing_id()).write.parquet(rows_dir + "/rows")
        df = df.sparkSession.read.parquet(rows_dir + "/rows")
        df = assign_parts(df, max_features, order + ["_rid"])
        order = order + ["_rid"]
    elif "crs" in df.columns:
        df = _parts_by_system(df)
    else:
        df = df.withColumn("part", F.lit(None).cast("int"))
    name = F.concat(F.lit(prefix + "_"), cc, F.lit("_roadsurface_lines"),
                    F.when(F.col("part").isNotNull(), F.concat(F.lit("_"), F.col("part").cast("string")))
                    .otherwise(F.lit("")), F.lit(".geojson"))
    props = properties_json(prop_cols, F.col("tags") if "tags" in df.columns else None)
    lines = df.select(cc.alias("country"), "part", name.alias("file_name"),
                      feature_line(props, F.col("geometry"), decimals).alias("line"),
                      *(["crs"] if "crs" in df.columns else []), *order)
    manifest = write_feature_files(lines, out_dir, zipped, order)
    if rows_dir:
        fs, path = filesystem(rows_dir)
        fs.delete_dir(path)
    return manifest


ROAD_PROPERTIES = ("osm_id", "osm_type", "highway", "surface", "smoothness")


def write_road_files(roads: DataFrame, out_dir: str) -> DataFrame:
    """Write road feature rows back as GeoJSON, one file per `source_file`.

    Each feature keeps its `fid` as the GeoJSON feature id, so repeated rows
    read back with the same number; properties are the road columns then the
    tag entries, geometry as stored.
    """
    props = properties_json(ROAD_PROPERTIES, F.col("tags"))
    lines = roads.select(
        F.col("country"), F.lit(None).cast("int").alias("part"), F.col("source_file").alias("file_name"),
        feature_line(props, F.col("geometry"), None, F.col("fid")).alias("line"), "fid")
    return write_feature_files(lines, out_dir, False, ["fid"])
