-- uses: valid_purchases, valid_sales
WITH received AS (
    SELECT brand, receivingdate AS stock_date, sum(quantity) AS units_in
    FROM valid_purchases
    WHERE quantity IS NOT NULL AND receivingdate IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT brand, salesdate AS stock_date, sum(salesquantity) AS units_out
    FROM valid_sales
    WHERE salesquantity IS NOT NULL AND salesdate IS NOT NULL
    GROUP BY ALL
)
SELECT brand, stock_date,
    coalesce(units_in, 0)::BIGINT AS units_received,
    coalesce(units_out, 0)::BIGINT AS units_sold,
    sum(units_received - units_sold) OVER (PARTITION BY brand ORDER BY stock_date)::BIGINT
        AS balance
FROM received
FULL JOIN sold USING (brand, stock_date)
