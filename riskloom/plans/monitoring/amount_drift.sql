-- uses: clean_silver
WITH sides AS (
    SELECT source_tag, transaction_type, amount, 0 AS is_new FROM txn_history
    UNION ALL SELECT source_tag, transaction_type, amount, 1 FROM clean_silver
), gaps AS (
    SELECT *, sum(is_new) OVER up_to / nullif(sum(is_new) OVER segment, 0)
              - sum(1 - is_new) OVER up_to / nullif(sum(1 - is_new) OVER segment, 0) AS gap
    FROM sides
    WINDOW segment AS (PARTITION BY source_tag, transaction_type),
           up_to AS (PARTITION BY source_tag, transaction_type ORDER BY amount)
)
SELECT source_tag, transaction_type,
       count(*) FILTER (is_new = 0) AS old_rows, count(*) FILTER (is_new = 1) AS new_rows,
       avg(amount) FILTER (is_new = 0) AS old_mean, avg(amount) FILTER (is_new = 1) AS new_mean,
       max(abs(gap)) AS ks_distance
FROM gaps GROUP BY ALL
