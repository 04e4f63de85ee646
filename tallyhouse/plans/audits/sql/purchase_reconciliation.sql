-- uses: purchase_lines
SELECT
    CASE
        WHEN reject_reason IS NOT NULL THEN reject_reason
        WHEN copies = 0 THEN 'unlisted'
        WHEN copies = 1 THEN 'counted_once'
        ELSE 'multiplied'
    END AS fate,
    count(*) AS line_count,
    coalesce(sum(dollars), 0)::DECIMAL(18, 2) AS input_dollars,
    coalesce(sum(dollars * copies) FILTER (reject_reason IS NULL), 0)::DECIMAL(18, 2)
        AS summary_dollars
FROM (
    SELECT *, (SELECT count(*) FROM purchase_prices AS p WHERE p.brand = brand_text) AS copies
    FROM purchase_lines
)
GROUP BY ALL
