-- The sales lines with a readable vendor and brand, as typed values.
SELECT * RENAME (vendorno AS vendornumber)
FROM (
    SELECT
        TRY_CAST(regexp_extract(
            COLUMNS(['vendorno', 'brand', 'salesquantity', 'store']), '^\s*([+-]?\d+)\s*$', 1
        ) AS BIGINT),
        TRY_CAST(regexp_extract(
            COLUMNS(['salesdollars', 'salesprice', 'excisetax']),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
        ) AS DECIMAL(18, 2)),
        TRY_CAST(regexp_extract(salesdate, '^\d{4}-\d\d-\d\d$') AS DATE) AS salesdate,
        arrived
    FROM store_sales
)
WHERE vendorno IS NOT NULL AND brand IS NOT NULL
