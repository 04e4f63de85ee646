-- uses: summary_values, summary_fences
SELECT column_name,
    any_value(q1) / 100 AS q1,
    any_value(q2) / 100 AS median,
    any_value(q3) / 100 AS q3,
    min(least(cents, q1)) FILTER (cents >= fence_low) / 100 AS whisker_low,
    max(greatest(cents, q3)) FILTER (cents <= fence_high) / 100 AS whisker_high,
    count(*) FILTER (cents < fence_low) AS outliers_low,
    count(*) FILTER (cents > fence_high) AS outliers_high
FROM summary_values
JOIN summary_fences USING (scope, column_name)
GROUP BY column_name
