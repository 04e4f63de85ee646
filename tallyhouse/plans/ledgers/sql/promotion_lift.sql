-- uses: valid_sales, price_entries
WITH lines AS (
    SELECT brand, salesdate, salesquantity, salesprice,
        sum(salesquantity) OVER (PARTITION BY salesdate) AS traffic
    FROM valid_sales
    WHERE salesdate IS NOT NULL AND salesprice IS NOT NULL AND salesquantity > 0
), days AS (
    SELECT brand, list_price, salesdate, traffic,
        sum(salesquantity) AS units,
        sum(salesquantity * (list_price - salesprice)) AS given_up
    FROM lines
    JOIN (SELECT brand, max(price) AS list_price FROM price_entries GROUP BY ALL) USING (brand)
    GROUP BY ALL
)
SELECT brand, list_price,
    count(*) FILTER (given_up > 0) AS promo_days,
    count(*) FILTER (given_up <= 0) AS regular_days,
    (sum(units) FILTER (given_up > 0))::BIGINT AS promo_units,
    coalesce(sum(units) FILTER (given_up <= 0), 0)::BIGINT AS regular_units,
    (sum(given_up) FILTER (given_up > 0))::DECIMAL(18, 2) AS discount,
    promo_units / sum(traffic) FILTER (given_up > 0)
        / (regular_units / sum(traffic) FILTER (given_up <= 0)) AS lift
FROM days
GROUP BY brand, list_price
HAVING promo_days > 0
