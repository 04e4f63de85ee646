-- All products with both cut-offs. A value is below a quantile if all its ties sort before the
-- quantile's position, and above it if they all sort after it.
-- uses: brand_performance
SELECT *,
    (count(*) OVER (ORDER BY totalsalesdollars) - 1) * 100 < 15 * (count(*) OVER () - 1)
        AND (rank() OVER (ORDER BY profitmargin) - 1) * 100 > 85 * (count(*) OVER () - 1)
        AS is_opportunity,
    quantile_cont(totalsalesdollars::DOUBLE, 0.15) OVER () AS sales_cutoff,
    quantile_cont(profitmargin, 0.85) OVER () AS margin_cutoff
FROM brand_performance
