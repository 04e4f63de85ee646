-- Every purchase as typed values, with the reason for which the summary refuses it.
SELECT *,
    CASE
        WHEN vendornumber IS NULL THEN 'bad_vendor'
        WHEN brand IS NULL THEN 'bad_brand'
        WHEN coalesce(purchaseprice, 0) <= 0 THEN 'bad_price'
    END AS reject_reason
FROM (
    SELECT
        TRY_CAST(regexp_extract(
            COLUMNS(['vendornumber', 'brand', 'quantity']), '^\s*([+-]?\d+)\s*$', 1
        ) AS BIGINT),
        TRY_CAST(regexp_extract(
            COLUMNS(['purchaseprice', 'dollars']),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
        ) AS DECIMAL(18, 2)),
        TRY_CAST(regexp_extract(receivingdate, '^\d{4}-\d\d-\d\d$') AS DATE) AS receivingdate,
        regexp_replace(vendorname, '^ +| +$', '', 'g') AS vendorname,
        purchases.brand AS brand_text,
        description,
        arrived
    FROM purchases
)
