-- uses: sales_totals, vendor_summary
SELECT *, (revenue * (summary_rows - 1))::DECIMAL(18, 2) AS misstated_dollars
FROM (
    SELECT vendornumber, brand,
        count(purchaseprice) AS summary_rows,
        coalesce(sold.totalsalesdollars, 0) AS revenue
    FROM sales_totals AS sold
    LEFT JOIN vendor_summary USING (vendornumber, brand)
    GROUP BY ALL
)
WHERE summary_rows <> 1
