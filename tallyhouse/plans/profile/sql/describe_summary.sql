-- uses: summary_columns, summary_values
SELECT column_name,
    count(amount) AS row_count,
    avg(amount) AS mean,
    stddev_samp(amount) AS std,
    min(amount)::DOUBLE AS minimum,
    quantile_cont(amount::DOUBLE, 0.25) AS q1,
    quantile_cont(amount::DOUBLE, 0.5) AS median,
    quantile_cont(amount::DOUBLE, 0.75) AS q3,
    max(amount)::DOUBLE AS maximum
FROM summary_columns
LEFT JOIN (SELECT * FROM summary_values WHERE scope = 'all') USING (column_name)
GROUP BY ALL
