-- The price list as typed values, next to the texts by which it is matched and grouped.
SELECT
    TRY_CAST(regexp_extract(
        COLUMNS(['brand', 'volume']), '^\s*([+-]?\d+)\s*$', 1
    ) AS BIGINT),
    TRY_CAST(regexp_extract(
        COLUMNS(['price']),
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
    ) AS DECIMAL(18, 2)),
    purchase_prices.brand AS brand_text,
    purchase_prices.volume AS volume_text
FROM purchase_prices
