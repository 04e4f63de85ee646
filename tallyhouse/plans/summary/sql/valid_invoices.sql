-- The invoices with a readable vendor, as typed values.
SELECT *
FROM (
    SELECT
        TRY_CAST(regexp_extract(
            COLUMNS(['vendornumber']), '^\s*([+-]?\d+)\s*$', 1
        ) AS BIGINT),
        TRY_CAST(regexp_extract(
            COLUMNS(['freight']),
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
        ) AS DECIMAL(18, 2)),
        TRY_CAST(regexp_extract(invoicedate, '^\d{4}-\d\d-\d\d$') AS DATE) AS invoicedate,
        invoicenumber,
        arrived
    FROM vendor_invoice
)
WHERE vendornumber IS NOT NULL
