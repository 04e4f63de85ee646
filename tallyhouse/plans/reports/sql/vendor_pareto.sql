-- uses: top_vendor_scorecard
SELECT place, vendorname, totalpurchasedollars, contribution_pct,
    sum(contribution_pct) OVER (ORDER BY place)::DECIMAL(18, 2) AS cumulative_pct,
    cumulative_pct >= 80 AS reaches_80
FROM top_vendor_scorecard
