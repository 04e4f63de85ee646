-- uses: top_vendor_scorecard
SELECT *,
    printf('%.1f%%', round_even((contribution_pct * 10)::DOUBLE, 0) / 10) AS share_label,
    (SELECT sum(contribution_pct) FROM top_vendor_scorecard)::DECIMAL(18, 2) AS top_ten_pct
FROM (
    SELECT place, vendorname, contribution_pct FROM top_vendor_scorecard
    UNION ALL
    SELECT max(place) + 1, 'Other Vendors', (100 - sum(contribution_pct))::DECIMAL(18, 2)
    FROM top_vendor_scorecard
    HAVING sum(contribution_pct) < 100
)
