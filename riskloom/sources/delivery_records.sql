-- uses: delivery_headers
SELECT file_path, line_no, line_text, source_tag, headings,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
                 THEN 'bad_quoting'
            WHEN len(fields) <> len(headings) THEN 'field_count'
       END AS malformation,
       list_position(['kaggle_primary', 'ulb_benchmark', 'paysim'], source_tag) AS feed_no,
       fields[list_position(headings, ['trans_num', NULL, 'nameOrig'][feed_no])] AS id_text,
       fields[list_position(headings, ['trans_date_trans_time', 'Time', 'step'][feed_no])]
           AS time_text,
       fields[list_position(headings, ['amt', 'Amount', 'amount'][feed_no])] AS amount_text,
       fields[list_position(headings, ['is_fraud', 'Class', 'isFraud'][feed_no])] AS label_text
FROM landing_lines JOIN delivery_headers USING (file_path)
WHERE line_text <> '' AND line_text <> header_text
