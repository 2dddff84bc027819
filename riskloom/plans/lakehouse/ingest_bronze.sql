-- uses: delivery_headers, delivery_records
WITH records AS (
    SELECT file_path, malformation IS NULL AS loaded, TRY_CAST(amount_text AS DOUBLE) AS amount,
           label_text
    FROM delivery_records
)
SELECT file_path, source_tag,
       count(*) FILTER (loaded) AS rows_loaded,
       count(*) FILTER (NOT loaded) AS rows_quarantined,
       coalesce(sum(amount) FILTER (loaded AND isfinite(amount)), 0) AS amount_total,
       count(*) FILTER (loaded AND label_text = '1') AS fraud_rows
FROM delivery_headers LEFT JOIN records USING (file_path)
GROUP BY ALL
