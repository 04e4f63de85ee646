-- uses: valid_purchases, price_entries, valid_sales, vendor_summary
WITH bought_before AS (
    SELECT vendornumber, line.brand, coalesce(sum(dollars), 0)::DECIMAL(18, 2) AS spend
    FROM valid_purchases AS line
    JOIN price_entries USING (brand_text)
    WHERE arrived IS NULL OR arrived < TIMESTAMP '2025-01-01'
    GROUP BY ALL
), sold_before AS (
    SELECT vendornumber, brand, sum(salesdollars)::DECIMAL(18, 2) AS revenue
    FROM valid_sales
    WHERE arrived IS NULL OR arrived < TIMESTAMP '2025-01-01'
    GROUP BY ALL
), at_close AS (
    SELECT vendornumber, brand, spend AS spend_before, coalesce(revenue, 0) AS revenue_before
    FROM bought_before
    LEFT JOIN sold_before USING (vendornumber, brand)
), today AS (
    SELECT vendornumber, brand,
        sum(totalpurchasedollars)::DECIMAL(18, 2) AS spend_after,
        any_value(totalsalesdollars) AS revenue_after
    FROM vendor_summary
    GROUP BY ALL
)
SELECT vendornumber, brand,
    CASE WHEN spend_before IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    spend_before, spend_after, revenue_before, revenue_after
FROM today
LEFT JOIN at_close USING (vendornumber, brand)
WHERE spend_before IS DISTINCT FROM spend_after OR revenue_before <> revenue_after
