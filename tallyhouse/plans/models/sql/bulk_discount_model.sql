-- uses: valid_purchases
WITH deviations AS (
    SELECT vendornumber, brand,
        min(quantity) OVER product < max(quantity) OVER product AS varies,
        ln(quantity) - avg(ln(quantity)) OVER product AS dx,
        ln(dollars::DOUBLE / quantity) - avg(ln(dollars::DOUBLE / quantity)) OVER product AS dy
    FROM valid_purchases
    WHERE quantity > 0 AND dollars > 0
    WINDOW product AS (PARTITION BY vendornumber, brand)
), slopes AS (
    SELECT vendornumber, count(*) AS line_count, count(DISTINCT brand) AS brand_count,
        sum(dx * dy) / sum(dx * dx) AS slope
    FROM deviations
    GROUP BY ALL
    HAVING bool_or(varies)
)
SELECT * EXCLUDE (slope),
    CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS elasticity,
    pow(2, elasticity) AS doubling_factor
FROM slopes
