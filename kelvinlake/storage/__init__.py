"""Storage layer: Parquet tables with idempotent writes, catalog registration and workspaces."""
