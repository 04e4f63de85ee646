-- Each vendor name's totals, and its share of spend in hundredths of a percent before rounding.
-- uses: profitable_summary
SELECT *,
    (totalpurchasedollars * 1000000)::HUGEINT
        / nullif((sum(totalpurchasedollars) OVER () * 100)::HUGEINT, 0) AS hundredths
FROM (
    SELECT vendorname,
        sum(totalpurchasedollars) AS totalpurchasedollars,
        sum(grossprofit)::DECIMAL(18, 2) AS grossprofit,
        sum(totalsalesdollars)::DECIMAL(18, 2) AS totalsalesdollars
    FROM profitable_summary
    WHERE vendorname IS NOT NULL
    GROUP BY ALL
)
