-- uses: vendor_figures
SELECT row_number() OVER (ORDER BY totalpurchasedollars DESC, vendorname) AS place,
    vendorname,
    totalpurchasedollars::DECIMAL(18, 2) AS totalpurchasedollars,
    grossprofit,
    totalsalesdollars,
    (round_even(hundredths, 0) / 100)::DECIMAL(18, 2) AS contribution_pct
FROM vendor_figures
