-- uses: ingest_bronze
SELECT source_tag, count(*) AS files, CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded,
       CAST(sum(rows_quarantined) AS BIGINT) AS rows_quarantined, sum(amount_total) AS amount_total,
       CAST(sum(fraud_rows) AS BIGINT) AS fraud_rows
FROM ingest_bronze WHERE rows_loaded + rows_quarantined > 0 GROUP BY source_tag
