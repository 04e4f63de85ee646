-- uses: profitable_summary
SELECT row_number() OVER (ORDER BY amount DESC, vendorname)::INTEGER AS place,
    vendorname,
    amount::DECIMAL(18, 2) AS unsold_capital,
    CASE
        WHEN abs(amount) >= 1e6 THEN printf('$%.2fM', round_even(amount / 1e4, 0) / 100)
        WHEN abs(amount) >= 1e3 THEN printf('$%.2fK', round_even(amount / 1e1, 0) / 100)
        ELSE printf('$%.0f', amount::DOUBLE)
    END AS capital_label
FROM (
    SELECT vendorname, sum((totalpurchasequantity - totalsalesquantity) * purchaseprice) AS amount
    FROM profitable_summary
    WHERE vendorname IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
