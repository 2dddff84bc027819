-- uses: delivery_headers
WITH usual AS (
    SELECT source_tag, headings AS expected FROM delivery_headers GROUP BY source_tag, headings
    QUALIFY row_number() OVER (PARTITION BY source_tag ORDER BY count(*) DESC, min(file_path)) = 1
), lengths AS (
    SELECT file_path, count(*) FILTER (line_no > 1) AS data_lines FROM landing_lines GROUP BY ALL
)
SELECT file_path, source_tag,
       [h FOR h IN headings IF NOT list_contains(expected, h)] AS added,
       [h FOR h IN expected IF NOT list_contains(headings, h)] AS missing,
       [h FOR h IN headings IF list_contains(expected, h)]
           <> [h FOR h IN expected IF list_contains(headings, h)] AS reordered,
       data_lines
FROM delivery_headers JOIN usual USING (source_tag) JOIN lengths USING (file_path)
