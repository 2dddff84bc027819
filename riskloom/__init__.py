"""Payment-fraud analytics on Spark, from CSV ingestion to audited alerts."""
