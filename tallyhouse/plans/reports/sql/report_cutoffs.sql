-- uses: flagged_brands, profitable_summary
WITH cutoffs (cutoff_name, cutoff) AS (
    SELECT 'brand_low_sales', max(sales_cutoff) FROM flagged_brands
    UNION ALL
    SELECT 'brand_high_margin', max(margin_cutoff) FROM flagged_brands
    UNION ALL
    SELECT 'cohort_low_sales', quantile_cont(totalsalesdollars::DOUBLE, 0.25)
    FROM profitable_summary
    UNION ALL
    SELECT 'cohort_top_sales', quantile_cont(totalsalesdollars::DOUBLE, 0.75)
    FROM profitable_summary
)
SELECT cutoff_name, cutoff,
    CASE
        WHEN cutoff_name = 'brand_low_sales' THEN format('{:,.2f}', round_even(cents, 0) / 100)
        WHEN cutoff_name = 'brand_high_margin' THEN printf('%.2f', round_even(cents, 0) / 100)
        WHEN abs(cents) >= 1e8 THEN printf('$%.2fM', round_even(cents / 1e6, 0) / 100)
        WHEN abs(cents) >= 1e5 THEN printf('$%.2fK', round_even(cents / 1e3, 0) / 100)
        ELSE printf('$%.0f', cents / 100)
    END AS label
FROM (SELECT *, round(cutoff * 100, 8) AS cents FROM cutoffs)
