"""Catalogue of the jobs, by name, for the command line."""

from pavemap.plans import audit, backfill, catalog, delivery, enrichment, exports, ingest, profiles, refresh, reports, upsert

JOBS = {
    "enrich_roads": enrichment.enrich_roads_job,
    "country_road_stats": enrichment.country_road_stats_job,
    "enrichment_coverage": enrichment.enrichment_coverage_job,
    "surface_km_by_continent": reports.surface_km_by_continent,
    "surface_km_by_highway": reports.surface_km_by_highway,
    "smoothness_surface_km": reports.smoothness_surface_km,
    "surface_km_by_edit_year": reports.surface_km_by_edit_year,
    "urban_paved_share": reports.urban_paved_share,
    "label_agreement": reports.label_agreement,
    "priority_disagreement": reports.priority_disagreement,
    "prediction_coverage_share": reports.prediction_coverage_share,
    "top_unpaved_urban_areas": reports.top_unpaved_urban_areas,
    "highway_paved_prior": reports.highway_paved_prior,
    "surface_class_tag_conflict": reports.surface_class_tag_conflict,
    "road_length_quantiles": reports.road_length_quantiles,
    "tag_override_report": reports.tag_override_report,
    "enrichment_fanout": reports.enrichment_fanout,
    "unmatched_roads_by_country": reports.unmatched_roads_by_country,
    "country_stats_delta": reports.country_stats_delta,
    "pavedness_classifier": reports.pavedness_classifier,
    "surface_grid_km": reports.surface_grid_km,
    "prediction_label_refresh": refresh.prediction_label_refresh,
    "prediction_length_repair": refresh.prediction_length_repair,
    "road_location_match": refresh.road_location_match,
    "backfill_exports": backfill.backfill_exports,
    "prediction_staging": profiles.prediction_staging,
    "prediction_country_tokens": profiles.prediction_country_tokens,
    "prediction_freshness": profiles.prediction_freshness,
    "imagery_before_edit": profiles.imagery_before_edit,
    "prediction_confidence_agreement": profiles.prediction_confidence_agreement,
    "duplicate_prediction_ids": profiles.duplicate_prediction_ids,
    "country_code_mismatch": profiles.country_code_mismatch,
    "prediction_changes": profiles.prediction_changes,
    "prediction_validation": profiles.prediction_validation,
    "road_surface_class": profiles.road_surface_class,
    "surface_tag_vocabulary": profiles.surface_tag_vocabulary,
    "unknown_surface_values": profiles.unknown_surface_values,
    "duplicate_road_features": profiles.duplicate_road_features,
    "approx_distinct_roads": profiles.approx_distinct_roads,
    "osm_element_tags": profiles.osm_element_tags,
    "element_latest_version": profiles.element_latest_version,
    "element_tag_keys": profiles.element_tag_keys,
    "catalog_resources_flat": catalog.catalog_resources_flat,
    "catalog_resource_validity": catalog.catalog_resource_validity,
    "latest_road_resources": catalog.latest_road_resources,
    "first_selected_countries": catalog.first_selected_countries,
    "catalog_resource_history": catalog.catalog_resource_history,
    "download_reconciliation": catalog.download_reconciliation,
    "backfill_roads": backfill.backfill_roads,
    "backfill_usa": backfill.backfill_usa,
    "world_road_table": backfill.world_road_table,
    "world_surface_report": backfill.world_surface_report,
    "road_archive_manifest": ingest.road_archive_manifest,
    "road_feature_ingest": ingest.road_feature_ingest,
    "road_geometry_normalise": ingest.road_geometry_normalise,
    "partition_inventory": audit.partition_inventory,
    "coverage_audit": audit.coverage_audit,
    "backfill_candidates": audit.backfill_candidates,
    "continent_coverage_summary": audit.continent_coverage_summary,
    "road_export_geojson": exports.road_export_geojson,
    "road_export_geopackage": exports.road_export_geopackage,
    "road_export_parts": exports.road_export_parts,
    "enriched_wide_export": exports.enriched_wide_export,
    "enrichment_upsert": upsert.enrichment_upsert,
    "archive_road_ingest": delivery.archive_road_ingest,
    "delivery_changes": delivery.delivery_changes,
    "delivery_merge": delivery.delivery_merge,
    "mapping_tasks": profiles.mapping_tasks,
}
