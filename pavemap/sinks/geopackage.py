"""GeoPackage export: one file per country (optionally zipped).

Each file is written inside one task with Python's sqlite3 (GeoPackage is a
SQLite layout), directly in a staging folder of the shared output location,
which must therefore be a mounted path.  Rows stream in batches; tag keys
become columns as they appear, so no country is held in memory.  Geometry is
encoded before rows are dealt out by file, by as many tasks as there are
partitions, so the task of a large country only inserts.
"""

import datetime
import os
import sqlite3
import struct
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavemap.operators.enrich import EXPORT_COLUMNS
from pavemap.runtime import ensure_on_executors
from pavemap.sinks.files import commit_staged, filesystem, new_staging_dir, task_attempt_tag
from pavemap.sinks.geojson import ZIP_LEVEL
from pavemap.sources.wkb import bounds, to_wkb

TABLE = "roads"
_SQL_TYPES = {"string": "TEXT", "bigint": "INTEGER", "int": "INTEGER", "double": "REAL",
              "boolean": "BOOLEAN", "timestamp_ntz": "DATETIME", "timestamp": "DATETIME"}

MAX_STATEMENTS = 10_000  # kept by a task, one for each set of tag keys

MANIFEST_SCHEMA = "country string, part int, file_name string, features bigint"
_ARROW_MANIFEST = pa.schema([("country", pa.string()), ("part", pa.int32()),
                             ("file_name", pa.string()), ("features", pa.int64())])

_WGS84 = ('GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
          'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433],AUTHORITY["EPSG","4326"]]')


def gpkg_geometry(wkt: str, srs_id: int = 4326) -> bytes:
    """GeoPackage binary: `GP` header (version 0, little endian, no envelope) + WKB."""
    wkb = to_wkb(wkt)
    if wkb is None:
        return None
    return b"GP" + struct.pack("<BBi", 0, 0x01, srs_id) + wkb


_SHAPE = "geom binary, box array<double>"


def _shapes(geometry: pa.Array) -> pa.Array:
    """GeoPackage binary and bounds of each WKT text."""
    texts = geometry.to_pylist()
    return pa.StructArray.from_arrays(
        [pa.array([gpkg_geometry(t) if t else None for t in texts], pa.binary()),
         pa.array([bounds(t) if t else None for t in texts], pa.list_(pa.float64()))], ["geom", "box"])


def _init(con, columns, types):
    con.execute("PRAGMA application_id = 1196444487")
    con.execute("PRAGMA user_version = 10300")
    con.execute("CREATE TABLE gpkg_spatial_ref_sys (srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY,"
                " organization TEXT NOT NULL, organization_coordsys_id INTEGER NOT NULL,"
                " definition TEXT NOT NULL, description TEXT)")
    con.executemany("INSERT INTO gpkg_spatial_ref_sys VALUES (?,?,?,?,?,?)", [
        ("Undefined cartesian SRS", -1, "NONE", -1, "undefined", None),
        ("Undefined geographic SRS", 0, "NONE", 0, "undefined", None),
        ("WGS 84 geodetic", 4326, "EPSG", 4326, _WGS84, "longitude/latitude coordinates"),
    ])
    con.execute("CREATE TABLE gpkg_contents (table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL,"
                " identifier TEXT UNIQUE, description TEXT DEFAULT '', last_change DATETIME NOT NULL,"
                " min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, srs_id INTEGER)")
    con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT NOT NULL, column_name TEXT NOT NULL,"
                " geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL, z TINYINT NOT NULL,"
                " m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name))")
    cols = ", ".join(f'"{c}" {_SQL_TYPES.get(t, "TEXT")}' for c, t in zip(columns, types))
    con.execute(f'CREATE TABLE "{TABLE}" (fid INTEGER PRIMARY KEY AUTOINCREMENT, geom GEOMETRY'
                + (", " + cols if cols else "") + ")")
    con.execute("INSERT INTO gpkg_geometry_columns VALUES (?, 'geom', 'GEOMETRY', 4326, 0, 0)", (TABLE,))


def _value(v):
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def _writer(staging: str, prop_cols, prop_types, zipped: bool):
    def write(batches):
        fs, base = filesystem(staging)
        attempt = task_attempt_tag()
        st = {"name": None}
        inserts = {}

        def insert(tags):
            """The statement for rows with these tag keys."""
            keys = tuple(tags)
            if keys not in inserts:
                if len(inserts) >= MAX_STATEMENTS:
                    inserts.clear()
                names = ["geom", *prop_cols, *keys]
                cols = ", ".join(f'"{c}"' for c in names)
                inserts[keys] = f'INSERT INTO "{TABLE}" ({cols}) VALUES ({", ".join("?" for _ in names)})'
            return inserts[keys]

        def open_file(name, key):
            tmp = f"{base}/{name}.{attempt}.inprogress"
            con = sqlite3.connect(tmp)
            # A file that isn't finished is never used, so it needs no journal and no waiting for the disk.
            con.execute("PRAGMA journal_mode = OFF")
            con.execute("PRAGMA synchronous = OFF")
            _init(con, prop_cols, prop_types)
            st.update(name=name, key=key, tmp=tmp, con=con, n=0, keys=set(), box=None)

        def add_tag_columns(tags):
            for k in tags:
                if k not in st["keys"] and k not in prop_cols:
                    st["con"].execute(f'ALTER TABLE "{TABLE}" ADD COLUMN "{k}" TEXT')
                    st["keys"].add(k)

        def close_file():
            con = st["con"]
            box = st["box"] or (None, None, None, None)
            con.execute("INSERT INTO gpkg_contents VALUES (?, 'features', ?, '', ?, ?, ?, ?, ?, 4326)",
                        (TABLE, TABLE, datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
                         *box))
            con.commit()
            con.close()
            final = f"{base}/{st['name']}"
            if zipped:
                ztmp = f"{final}.zip.{attempt}.inprogress"
                with zipfile.ZipFile(ztmp, "w", compression=zipfile.ZIP_DEFLATED, compresslevel=ZIP_LEVEL) as zf:
                    zf.write(st["tmp"], arcname=st["name"])
                os.remove(st["tmp"])
                os.replace(ztmp, final + ".zip")
                fname = st["name"] + ".zip"
            else:
                os.replace(st["tmp"], final)
                fname = st["name"]
            country, part = st["key"]
            return {"country": country, "part": part, "file_name": fname, "features": st["n"]}

        done = []
        try:
            for batch in batches:
                d = batch.to_pydict()
                tags_col = d.get("tags") or [None] * batch.num_rows
                for i in range(batch.num_rows):
                    name = d["file_name"][i]
                    if name != st["name"]:
                        if st["name"] is not None:
                            done.append(close_file())
                        open_file(name, (d["country"][i], d["part"][i]))
                    tags = dict(tags_col[i] or [])
                    add_tag_columns(tags)
                    shape = d["shape"][i]
                    b = shape["box"]
                    if b:
                        box = st["box"]
                        st["box"] = b if box is None else (min(box[0], b[0]), min(box[1], b[1]),
                                                           max(box[2], b[2]), max(box[3], b[3]))
                    st["con"].execute(insert(tags), [
                        shape["geom"], *[_value(d[c][i]) for c in prop_cols], *tags.values()])
                    st["n"] += 1
                if done:
                    yield pa.RecordBatch.from_pylist(done, schema=_ARROW_MANIFEST)
                    done = []
            if st["name"] is not None:
                yield pa.RecordBatch.from_pylist([close_file()], schema=_ARROW_MANIFEST)
        except BaseException:
            if st.get("con") is not None:
                try:
                    st["con"].close()
                    os.remove(st["tmp"])
                except Exception:
                    pass
            raise

    return write


def export_geopackages(df: DataFrame, out_dir: str, prefix: str = None, zipped: bool = True,
                       prop_cols=EXPORT_COLUMNS, name_col: str = None) -> DataFrame:
    """Write `<prefix>_<cc>_roadsurface_lines.gpkg` per country (or per `name_col`)."""
    spark = df.sparkSession
    ensure_on_executors(spark)
    types = [df.schema[c].dataType.simpleString() for c in prop_cols]
    cc = F.lower(F.col("country"))
    name = F.col(name_col) if name_col else F.concat(F.lit(prefix + "_"), cc, F.lit("_roadsurface_lines.gpkg"))
    order = [c for c in ("source_file", "fid", "osm_id", "road_osm_id") if c in df.columns]
    cols = [cc.alias("country"), F.lit(None).cast("int").alias("part"), name.alias("file_name"),
            F.arrow_udf(_shapes, _SHAPE)("geometry").alias("shape"), *[F.col(c) for c in prop_cols]]
    if "tags" in df.columns:
        cols.append("tags")
    rows = df.select(*cols, *[F.col(c).alias("_o_" + c) for c in order])
    staging = new_staging_dir(out_dir)
    arranged = rows.repartition("file_name").sortWithinPartitions("file_name", *["_o_" + c for c in order])
    manifest = arranged.mapInArrow(_writer(staging, list(prop_cols), types, zipped), MANIFEST_SCHEMA).collect()
    commit_staged(out_dir, staging, [r["file_name"] for r in manifest])
    return spark.createDataFrame([r.asDict() for r in manifest], MANIFEST_SCHEMA)


ROAD_PROPERTIES = ("osm_id", "osm_type", "highway", "surface", "smoothness")


def write_road_files(roads: DataFrame, out_dir: str) -> DataFrame:
    """Write road rows as GeoPackages, one file per `source_file`.

    GeoPackage feature ids are the table's primary key, so features are
    numbered in `fid` order and exact repeats get their own number.
    """
    return export_geopackages(roads, out_dir, zipped=False, prop_cols=ROAD_PROPERTIES,
                              name_col="source_file")
