"""Jobs whose result is not a fixed SQL statement: sketches, model, merges, plans."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pavemap.operators.classifier import holdout_accuracy, label_unknown, train
from pavemap.plans import profiles, reports
from pavemap.plans.enrichment import enriched
from pavemap.sinks import files
from pavemap.sinks.geojson import export_countries
from pavemap.sources.roads import file_road_rows
from pavemap.sources.tables import Tables


def test_approx_distinct_roads_close_to_exact(spark, medium):
    approx = {r.country: r for r in profiles.approx_distinct_roads(spark, medium).collect()}
    roads = file_road_rows(Tables(spark, medium).road_features)
    exact = {r[0]: (r[1], r[2]) for r in roads.groupBy("country").agg(
        F.count(F.lit(1)), F.countDistinct("road_id")).collect()}
    assert approx.keys() == exact.keys()
    for c, (rows, distinct) in exact.items():
        assert approx[c].exact_rows == rows
        if distinct < 100:
            assert approx[c].approx_roads == distinct
        else:
            assert abs(approx[c].approx_roads - distinct) <= 0.05 * distinct


def test_quantiles_are_group_values_near_the_right_rank(spark, small):
    rows = enriched(spark, small).where(F.col("osm_length").isNotNull())
    groups = {}
    for r in rows.select("country", "combined_surface_DL_priority", "osm_length").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for q in reports.road_length_quantiles(spark, small).collect():
        values = sorted(groups[(q.country, q.surface_class)])
        assert q.rows == len(values)
        for p, got in ((0.5, q.p50), (0.9, q.p90)):
            target = math.ceil(p * len(values))
            tol = max(1, math.ceil(0.01 * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_classifier_beats_country_majority(spark, data_root):
    rows = enriched(spark, os.path.join(data_root, "sf0.1")).cache()
    model = train(rows)
    q = holdout_accuracy(model, rows).collect()[0]
    assert q.rows >= 1000 and q.accuracy >= q.baseline + 0.05
    out = label_unknown(model, rows)
    bad = out.where((F.col("probability_paved") < 0) | (F.col("probability_paved") > 1)
                    | ((F.col("probability_paved") >= 0.5) != (F.col("predicted_class") == "paved")))
    assert bad.count() == 0
    assert out.count() == out.select("source_file", "fid").distinct().count()
    rows.unpersist()


def test_exports_accept_file_uris(spark, small):
    folder = tempfile.mkdtemp(dir="/tmp")
    rows = enriched(spark, small)
    manifest = export_countries(rows, f"file://{folder}/out", "p", max_features=50).collect()
    assert sorted(os.listdir(f"{folder}/out")) == sorted(r.file_name for r in manifest)
    assert os.listdir(folder) == ["out"]


def test_staging_keeps_the_filesystem_of_the_target(tmp_path):
    assert files.new_staging_dir(f"file://{tmp_path}/out").startswith(f"file://{tmp_path}/out.staging-")
    with pytest.raises(Exception):
        files.new_staging_dir("unknown://host/out")


def test_catalog_json_snapshot_flattens_like_the_table(spark, odd):
    from pavemap.sources.catalog import catalog_resources, read_catalog_json
    from tests.compare import rows_of_spark

    table = Tables(spark, odd).catalog_datasets
    path = os.path.join(tempfile.mkdtemp(dir="/tmp"), "catalog.json")
    table.write.json(path)
    a = rows_of_spark(catalog_resources(table))
    b = rows_of_spark(catalog_resources(read_catalog_json(spark, path)))
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_selection_manifest_is_one_json_object_keyed_by_country(spark, odd):
    import json

    from pavemap.operators.catalog import latest_per_country, selection_manifest, valid_resources
    from pavemap.sources.catalog import catalog_resources

    latest = latest_per_country(valid_resources(catalog_resources(Tables(spark, odd).catalog_datasets)))
    doc = json.loads(selection_manifest(latest).collect()[0][0])
    rows = {r.country: r for r in latest.collect()}
    assert doc.keys() == rows.keys()
    for country, entry in doc.items():
        r = rows[country]
        assert entry["url"] == r.url and entry["dataset"] == r.dataset and entry["resources"] == r.resources
        assert entry["timestamp"] == r.timestamp.isoformat()
