SELECT *, if(regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
             try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S'), NULL) AS ts
FROM card_txns
