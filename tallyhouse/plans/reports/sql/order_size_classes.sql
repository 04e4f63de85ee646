-- A quantity is at most a tercile if its first tie does not sort after the tercile's position.
-- uses: profitable_summary
SELECT vendornumber, brand, purchaseprice, totalpurchasequantity, totalpurchasedollars,
    totalpurchasedollars::DOUBLE / nullif(totalpurchasequantity, 0) AS unit_purchase_price,
    CASE
        WHEN 3 * smaller <= last_position THEN 'Small'
        WHEN 3 * smaller <= 2 * last_position THEN 'Medium'
        ELSE 'Large'
    END AS order_size
FROM (
    SELECT *,
        rank() OVER (ORDER BY totalpurchasequantity) - 1 AS smaller,
        count(*) OVER () - 1 AS last_position
    FROM profitable_summary
)
