WITH combinations AS (
    SELECT unnest((SELECT list(DISTINCT model_version) FROM score_log)) AS model_version, source_tag
    FROM (SELECT source_tag FROM txn_history UNION SELECT source_tag FROM score_log)
), scores AS (
    SELECT model_version, source_tag, transaction_id, ts, count(*) AS copies
    FROM score_log GROUP BY ALL
), of_history AS (
    SELECT c.model_version, c.source_tag, count(copies) AS scored,
           count(h.amount) FILTER (h.ts IS NULL) AS untimed,
           count(h.ts) FILTER (copies IS NULL) AS missed
    FROM combinations c LEFT JOIN txn_history h USING (source_tag)
    LEFT JOIN scores s ON s.model_version = c.model_version AND s.ts = h.ts
                      AND s.transaction_id IS NOT DISTINCT FROM h.transaction_id
    GROUP BY ALL
), of_log AS (
    SELECT model_version, s.source_tag, CAST(sum(copies) AS BIGINT) AS logged,
           count(*) AS different,
           count(*) - count(h.amount) AS unmatched
    FROM scores s
    LEFT JOIN txn_history h
           ON s.ts = h.ts AND s.transaction_id IS NOT DISTINCT FROM h.transaction_id
    GROUP BY ALL
)
SELECT of_history.*, coalesce(logged, 0) AS score_rows, coalesce(logged - different, 0) AS repeats,
       coalesce(unmatched, 0) AS strays, missed + repeats + strays = 0 AS complete
FROM of_history LEFT JOIN of_log USING (model_version, source_tag)
