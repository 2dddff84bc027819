-- uses: featured_silver
SELECT * FROM featured_silver WHERE fraud_label IN (0, 1)
