WITH cells AS (
    SELECT 'card_txns' AS feed, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM card_txns)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'anon_txns', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM anon_txns)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wallet_txns', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM wallet_txns)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, column_name IN ('trans_num', 'trans_date_trans_time', 'merchant', 'category', 'memo',
                              'txn_type', 'name_orig', 'name_dest') AS is_text,
           if(is_text, cell, NULL) AS words, CAST(if(is_text, NULL, cell) AS DOUBLE) AS x
    FROM cells
), feed_columns AS (
    SELECT table_name AS feed, column_name FROM information_schema.columns
    WHERE table_name IN ('card_txns', 'anon_txns', 'wallet_txns')
)
SELECT feed, column_name, count(is_text) AS n_rows, count(is_text) - count(cell) AS n_null,
       count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (words = '') AS n_empty,
       count(DISTINCT words) + count(DISTINCT x) FILTER (NOT isnan(x)) AS n_distinct,
       min(x) FILTER (NOT isnan(x)) AS min_value, max(x) FILTER (NOT isnan(x)) AS max_value,
       CAST(max(length(words)) AS INTEGER) AS max_length
FROM feed_columns LEFT JOIN typed USING (feed, column_name) GROUP BY feed, column_name
