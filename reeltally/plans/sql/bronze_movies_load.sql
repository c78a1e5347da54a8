SELECT *, TIMESTAMP '2025-01-01 03:00:00' AS ingested_at FROM landed_catalog
