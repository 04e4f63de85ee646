-- uses: sales_cohorts
WITH margins AS (
    SELECT cohort, (profitmargin * 100)::BIGINT AS cents FROM sales_cohorts
), spreads AS (
    SELECT cohort, count(*) AS n, min(cents) AS smallest, max(cents) - min(cents) AS extent,
        quantile_cont(cents, 0.75) - quantile_cont(cents, 0.25) AS box
    FROM margins
    GROUP BY ALL
), layouts AS (
    SELECT cohort, n,
        CASE WHEN extent = 0 THEN smallest - 50 ELSE smallest END AS low,
        CASE WHEN extent = 0 THEN 100 ELSE extent END AS span,
        CASE WHEN extent = 0 THEN 1 ELSE ceil(
            greatest(log2(n) + 1, least(extent * cbrt(n) / nullif(2 * box, 0), 2 * sqrt(n)))
        ) END::BIGINT AS bins
    FROM spreads
), counts AS (
    SELECT cohort, least((cents - low) * bins // span, bins - 1) AS bin, count(*) AS filled
    FROM margins
    JOIN layouts USING (cohort)
    GROUP BY ALL
)
SELECT cohort, bin::INTEGER AS bin,
    (low + bin * span / bins) / 100 AS bin_low,
    (low + (bin + 1) * span / bins) / 100 AS bin_high,
    coalesce(filled, 0) AS row_count,
    row_count * bins * 100 / (n * span) AS density
FROM (SELECT *, unnest(range(bins)) AS bin FROM layouts)
LEFT JOIN counts USING (cohort, bin)
