-- uses: fenced_unit_prices
SELECT order_size, count(*) AS row_count, q1, median, q3,
    min(least(unit_purchase_price, q1)) FILTER (side IS DISTINCT FROM 'low') AS whisker_low,
    max(greatest(unit_purchase_price, q3)) FILTER (side IS DISTINCT FROM 'high') AS whisker_high,
    count(*) FILTER (side = 'low') AS outliers_low,
    count(*) FILTER (side = 'high') AS outliers_high
FROM fenced_unit_prices
GROUP BY ALL
