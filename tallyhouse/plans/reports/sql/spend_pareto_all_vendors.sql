-- uses: purchase_contribution
SELECT place, vendorname, totalpurchasedollars,
    sum(totalpurchasedollars) OVER (ORDER BY place)::DECIMAL(18, 2) AS cumulative_dollars,
    cumulative_dollars::DOUBLE * 100 / sum(totalpurchasedollars) OVER () AS cumulative_pct,
    cumulative_dollars - totalpurchasedollars < 0.8 * sum(totalpurchasedollars) OVER ()
        AS in_first_80
FROM purchase_contribution
WHERE totalpurchasedollars > 0
