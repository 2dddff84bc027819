WITH scores AS (
    SELECT model_version, CAST(round_even(fraud_probability * 10, 0) AS INTEGER) AS tenth
    FROM score_log
)
SELECT model_version, tenth, printf('Prob %.1f', tenth / 10) AS bin_label, count(*) AS n_rows
FROM scores GROUP BY ALL
