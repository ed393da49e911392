"""Writers: tables, CSV reports, manifests and vector-format exports."""
