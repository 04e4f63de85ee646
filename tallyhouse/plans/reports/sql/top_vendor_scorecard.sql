-- uses: purchase_contribution
SELECT row_number() OVER (ORDER BY totalsalesdollars DESC, vendorname)::INTEGER AS place,
    vendorname, totalsalesdollars, totalpurchasedollars, grossprofit, contribution_pct,
    labels[1] AS sales_label,
    labels[2] AS purchase_label,
    labels[3] AS profit_label
FROM (
    SELECT * EXCLUDE (place), [
        CASE
            WHEN abs(amount) >= 1e6 THEN printf('$%.2fM', round_even(amount / 1e4, 0) / 100)
            WHEN abs(amount) >= 1e3 THEN printf('$%.2fK', round_even(amount / 1e1, 0) / 100)
            ELSE printf('$%.0f', amount::DOUBLE)
        END
        FOR amount IN [totalsalesdollars, totalpurchasedollars, grossprofit]
    ] AS labels
    FROM purchase_contribution
)
QUALIFY place <= 10
