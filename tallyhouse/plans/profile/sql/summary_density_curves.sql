-- Every value against every grid point.
-- uses: summary_values
WITH curves AS (
    SELECT scope, column_name,
        min(amount)::DOUBLE AS low,
        (max(amount) - min(amount))::DOUBLE AS span,
        stddev_samp(amount) * pow(count(*), -0.2) AS h
    FROM summary_values
    GROUP BY ALL
), grid AS (
    SELECT *, low + span * grid_point / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS grid_point FROM curves WHERE span > 0)
), heights AS (
    SELECT scope, column_name, grid_point, x,
        sum(exp(-pow((x - amount::DOUBLE) / h, 2) / 2) * span / 30 / h / sqrt(2 * pi())) AS height
    FROM grid
    JOIN summary_values USING (scope, column_name)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN height < 1e-9 THEN 0 ELSE height END AS height) FROM heights
