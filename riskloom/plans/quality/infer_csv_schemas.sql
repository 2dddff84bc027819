-- uses: delivery_headers, delivery_records
WITH cells AS (
    SELECT source_tag, unnest(headings) AS column_name, unnest(fields) AS field
    FROM delivery_records WHERE malformation IS NULL
    UNION ALL
    SELECT source_tag, unnest(headings), NULL FROM delivery_headers
), kinds AS (
    SELECT source_tag, column_name,
           CASE WHEN field = '' THEN 'empty'
                WHEN regexp_full_match(field, '-?\d{1,18}') THEN 'integer'
                WHEN regexp_full_match(field, '-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN') THEN 'decimal'
                WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                     AND try_strptime(field, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'timestamp'
                WHEN field IS NOT NULL THEN 'text'
           END AS kind
    FROM cells
)
SELECT source_tag, column_name,
       CASE WHEN bool_and(kind = 'integer') FILTER (kind <> 'empty') THEN 'bigint'
            WHEN bool_and(kind IN ('integer', 'decimal')) FILTER (kind <> 'empty') THEN 'double'
            WHEN bool_and(kind = 'timestamp') FILTER (kind <> 'empty') THEN 'timestamp'
            ELSE 'string'
       END AS inferred_type,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'timestamp') AS n_timestamp,
       count(*) FILTER (kind = 'text') AS n_text
FROM kinds GROUP BY source_tag, column_name
