-- Every margin against every grid point.
-- uses: sales_cohorts
WITH curves AS (
    SELECT cohort,
        min(profitmargin)::DOUBLE AS low,
        (max(profitmargin) - min(profitmargin))::DOUBLE AS span,
        stddev_samp(profitmargin) * pow(count(*), -0.2) AS h
    FROM sales_cohorts
    GROUP BY ALL
), grid AS (
    SELECT *, low + span * grid_point / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS grid_point FROM curves WHERE span > 0)
), densities AS (
    SELECT cohort, grid_point, x,
        avg(exp(-pow((x - profitmargin::DOUBLE) / h, 2) / 2) / h / sqrt(2 * pi())) AS density
    FROM grid
    JOIN sales_cohorts USING (cohort)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density) FROM densities
