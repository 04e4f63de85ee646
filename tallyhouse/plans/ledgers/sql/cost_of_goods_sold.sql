-- Amounts are whole cents until the end, so that the cost rounds exactly.
-- uses: valid_purchases, valid_sales
WITH RECURSIVE months AS MATERIALIZED (
    SELECT brand, date_trunc('month', day)::DATE AS month_start,
        sum(received) AS received, (sum(spend) * 100)::HUGEINT AS spend,
        sum(sold) AS sold, (sum(revenue) * 100)::HUGEINT AS revenue,
        row_number() OVER (PARTITION BY brand ORDER BY month_start) AS step
    FROM (
        SELECT brand, receivingdate, quantity, dollars, 0, 0
        FROM valid_purchases WHERE quantity > 0 AND dollars > 0
        UNION ALL
        SELECT brand, salesdate, 0, 0, salesquantity, coalesce(salesdollars, 0)
        FROM valid_sales WHERE salesquantity IS NOT NULL
    ) AS moves (brand, day, received, spend, sold, revenue)
    WHERE day IS NOT NULL
    GROUP BY brand, month_start
), accounts (brand, step, cost, units, worth, uncosted) AS (
    SELECT DISTINCT brand, 0::BIGINT, 0::HUGEINT, 0::HUGEINT, 0::HUGEINT, 0::HUGEINT FROM months
    UNION ALL
    SELECT brand, step, charged, available - issued, held - charged, due - issued
    FROM (
        SELECT months.brand, months.step,
            units + received AS available, worth + spend AS held, uncosted + sold AS due,
            least(greatest(due, 0), available) AS issued,
            coalesce((2 * held * issued + available) // nullif(2 * available, 0), 0) AS charged
        FROM accounts
        JOIN months ON months.brand = accounts.brand AND months.step = accounts.step + 1
    )
)
SELECT brand, month_start,
    received::BIGINT AS units_received,
    (spend * 0.01)::DECIMAL(18, 2) AS spend,
    sold::BIGINT AS units_sold,
    (revenue * 0.01)::DECIMAL(18, 2) AS revenue,
    (cost * 0.01)::DECIMAL(18, 2) AS cost_of_sales,
    ((revenue - cost) * 0.01)::DECIMAL(18, 2) AS gross_profit,
    units::BIGINT AS closing_units,
    (worth * 0.01)::DECIMAL(18, 2) AS closing_value,
    uncosted::BIGINT AS uncosted_units
FROM months
JOIN accounts USING (brand, step)
