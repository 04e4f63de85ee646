-- uses: valid_purchases, sales_totals
WITH lots AS (
    SELECT vendornumber, brand, receivingdate, purchaseprice,
        sum(quantity)::BIGINT AS units_received
    FROM valid_purchases
    WHERE quantity > 0 AND receivingdate IS NOT NULL
    GROUP BY ALL
), remaining AS (
    SELECT lots.*,
        least(
            units_received,
            sum(units_received) OVER oldest_first - greatest(coalesce(totalsalesquantity, 0), 0)
        )::BIGINT AS units_left
    FROM lots
    LEFT JOIN sales_totals USING (vendornumber, brand)
    WINDOW oldest_first AS (PARTITION BY vendornumber, brand ORDER BY receivingdate, purchaseprice)
)
SELECT *,
    (units_left * purchaseprice)::DECIMAL(18, 2) AS unsold_value,
    (DATE '2024-12-31' - receivingdate)::INTEGER AS age_days
FROM remaining
WHERE units_left > 0
