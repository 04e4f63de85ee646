-- uses: vendor_postings
WITH months AS (
    SELECT vendornumber, date_trunc('month', posted)::DATE AS month_start,
        coalesce(sum(spend), 0)::DECIMAL(18, 2) AS spend,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
        coalesce(sum(freight), 0)::DECIMAL(18, 2) AS freight
    FROM vendor_postings
    WHERE posted IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    (this.revenue - this.spend)::DECIMAL(18, 2) AS gross_profit,
    (this.revenue - earlier.revenue)::DECIMAL(18, 2) AS revenue_change
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.vendornumber = this.vendornumber
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
