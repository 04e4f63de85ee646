-- Quartiles and fences in cents, where quarters and eighths are exact in a double.
-- uses: summary_values
SELECT scope, column_name,
    quantile_cont(cents::DOUBLE, 0.25) AS q1,
    quantile_cont(cents::DOUBLE, 0.5) AS q2,
    quantile_cont(cents::DOUBLE, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS fence_low,
    q3 + 1.5 * (q3 - q1) AS fence_high
FROM summary_values
WHERE scope = 'all'
GROUP BY scope, column_name
