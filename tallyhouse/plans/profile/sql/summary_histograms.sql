-- uses: summary_values
WITH ranges AS (
    SELECT scope, column_name,
        min(cents) - CASE WHEN min(cents) = max(cents) THEN 50 ELSE 0 END AS low,
        coalesce(nullif(max(cents) - min(cents), 0), 100) AS span
    FROM summary_values
    GROUP BY ALL
), counts AS (
    SELECT scope, column_name, least((cents - low) * 30 // span, 29) AS bin, count(*) AS filled
    FROM summary_values
    JOIN ranges USING (scope, column_name)
    GROUP BY ALL
)
SELECT scope, column_name, bin::INTEGER AS bin,
    (low * 30 + bin * span) / 3000 AS bin_low,
    (low * 30 + (bin + 1) * span) / 3000 AS bin_high,
    coalesce(filled, 0) AS row_count
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges)
LEFT JOIN counts USING (scope, column_name, bin)
