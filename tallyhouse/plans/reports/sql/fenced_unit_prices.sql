-- Each unit price with its size's quartiles, and the side on which it is an outlier, if any.
-- uses: order_size_classes
SELECT *,
    quantile_cont(unit_purchase_price, 0.25) OVER same_size AS q1,
    quantile_cont(unit_purchase_price, 0.5) OVER same_size AS median,
    quantile_cont(unit_purchase_price, 0.75) OVER same_size AS q3,
    CASE
        WHEN unit_purchase_price < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN unit_purchase_price > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high'
    END AS side
FROM order_size_classes
WHERE unit_purchase_price IS NOT NULL
WINDOW same_size AS (PARTITION BY order_size)
