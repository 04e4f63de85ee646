-- uses: brand_performance
SELECT (sales_rank + 1)::INTEGER AS place, description, amount AS totalsalesdollars,
    CASE
        WHEN abs(amount) >= 1e6 THEN printf('$%.2fM', round_even(amount / 1e4, 0) / 100)
        WHEN abs(amount) >= 1e3 THEN printf('$%.2fK', round_even(amount / 1e1, 0) / 100)
        ELSE printf('$%.0f', amount::DOUBLE)
    END AS sales_label
FROM (SELECT * RENAME (totalsalesdollars AS amount) FROM brand_performance)
WHERE sales_rank < 10
