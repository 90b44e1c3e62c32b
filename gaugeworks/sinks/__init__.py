"""Writers: Parquet, CSV and JSON files, snapshots and catalog tables."""
