-- uses: summary_columns, summary_values
WITH cells AS MATERIALIZED (
    SELECT * FROM summary_values WHERE scope = 'profitable'
    UNION ALL BY NAME
    SELECT column_name, 0 AS row_id FROM summary_columns
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
    nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS r
FROM cells AS a
JOIN cells AS b USING (row_id)
GROUP BY ALL
