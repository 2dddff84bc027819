SELECT file_path, line_text AS header_text,
       CASE WHEN regexp_matches(file_path, '(^|/)fraudTrain\.csv$') THEN 'kaggle_primary'
            WHEN regexp_matches(file_path, '(^|/)creditcard\.csv$') THEN 'ulb_benchmark'
            WHEN regexp_matches(file_path, '(^|/)PS_2017[^/]*\.csv$') THEN 'paysim'
       END AS source_tag,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
            AS headings
FROM landing_lines
WHERE line_no = 1 AND source_tag IS NOT NULL
