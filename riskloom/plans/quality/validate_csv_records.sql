-- uses: delivery_records
SELECT file_path, line_no, source_tag,
       CASE WHEN malformation IS NOT NULL THEN malformation
            WHEN id_text = '' THEN 'missing_id'
            WHEN time_text IS NOT NULL AND NOT CASE source_tag
                     WHEN 'paysim' THEN regexp_full_match(time_text, '-?\d+')
                     WHEN 'ulb_benchmark'
                         THEN regexp_full_match(time_text, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                     ELSE regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                          AND try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                 END THEN 'bad_time'
            WHEN NOT regexp_full_match(amount_text, '(-?\d+(\.\d+)?([eE][-+]?\d+)?)?')
                 THEN 'bad_amount'
            WHEN label_text NOT IN ('', '0', '1') THEN 'bad_label'
       END AS reason,
       line_text
FROM delivery_records WHERE reason IS NOT NULL
