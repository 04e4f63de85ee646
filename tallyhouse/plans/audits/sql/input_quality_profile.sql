-- One row that is not counted keeps the columns of an empty table in view.
WITH cells AS (
    SELECT 'purchases' AS table_name, column_name, cell, counted
    FROM (SELECT *, true AS counted FROM purchases UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        vendornumber, brand, purchaseprice, quantity, dollars, receivingdate
    ))
    UNION ALL
    SELECT 'purchase_prices', column_name, cell, counted
    FROM (SELECT *, true AS counted FROM purchase_prices UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (brand, price, volume))
    UNION ALL
    SELECT 'store_sales', column_name, cell, counted
    FROM (SELECT *, true AS counted FROM store_sales UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        vendorno, brand, salesquantity, salesdollars, salesprice, excisetax, store, salesdate
    ))
    UNION ALL
    SELECT 'vendor_invoice', column_name, cell, counted
    FROM (SELECT *, true AS counted FROM vendor_invoice UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (vendornumber, freight, invoicedate))
), readings AS (
    SELECT *,
        CASE
            WHEN column_name LIKE '%date' THEN
                TRY_CAST(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
            WHEN regexp_matches(column_name, 'price|dollars|tax|freight') THEN
                TRY_CAST(
                    regexp_extract(cell, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
                    AS DECIMAL(18, 2)
                )::VARCHAR
            ELSE TRY_CAST(regexp_extract(cell, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)::VARCHAR
        END AS reading
    FROM cells
)
SELECT table_name, column_name,
    count(*) FILTER (counted) AS row_count,
    count(*) FILTER (counted AND cell IS NULL) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(reading) AS readable_count,
    count(*) FILTER (cell <> '' AND reading IS NULL) AS malformed_count,
    count(*) FILTER (TRY_CAST(reading AS DOUBLE) < 0) AS negative_count,
    count(DISTINCT reading) AS distinct_count
FROM readings
GROUP BY ALL
