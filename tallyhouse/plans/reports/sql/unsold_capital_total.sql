-- uses: profitable_summary
SELECT amount::DECIMAL(18, 2) AS unsold_capital,
    CASE
        WHEN abs(amount) >= 1e6 THEN printf('$%.2fM', round_even(amount / 1e4, 0) / 100)
        WHEN abs(amount) >= 1e3 THEN printf('$%.2fK', round_even(amount / 1e1, 0) / 100)
        ELSE printf('$%.0f', amount::DOUBLE)
    END AS capital_label
FROM (
    SELECT coalesce(sum((totalpurchasequantity - totalsalesquantity) * purchaseprice), 0) AS amount
    FROM profitable_summary
)
