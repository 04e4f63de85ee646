-- uses: valid_purchases
WITH costs AS (
    SELECT brand, vendornumber, sum(quantity) AS bought, sum(dollars) AS paid,
        (((paid * 200)::HUGEINT // bought + 1) // 2 * 0.01)::DECIMAL(18, 2) AS unit_cost
    FROM valid_purchases
    WHERE quantity > 0 AND dollars > 0
    GROUP BY brand, vendornumber
)
SELECT brand,
    count(*) AS vendor_count,
    first(vendornumber ORDER BY unit_cost, vendornumber) AS best_vendor,
    min(unit_cost) AS best_unit_cost,
    sum(bought)::BIGINT AS units,
    sum(paid)::DECIMAL(18, 2) AS spend,
    (spend - units * best_unit_cost)::DECIMAL(18, 2) AS saving
FROM costs
GROUP BY brand
HAVING count(*) > 1
