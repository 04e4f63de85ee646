-- uses: price_entries, valid_purchases
WITH repeated AS (
    SELECT brand_text,
        count(*) AS list_rows,
        count(DISTINCT struct_pack(price, volume_text)) AS variants,
        min(price) AS min_price,
        max(price) AS max_price
    FROM price_entries
    WHERE brand IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT repeated.*,
    count(vendornumber) AS purchase_lines,
    coalesce(sum(dollars * (list_rows - 1)), 0)::DECIMAL(18, 2) AS extra_dollars
FROM repeated
LEFT JOIN valid_purchases USING (brand_text)
GROUP BY ALL
