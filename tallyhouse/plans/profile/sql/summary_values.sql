-- Every number of the summary on a row of its own, once per scope that its row is in.
-- uses: vendor_summary, profitable_summary
WITH scoped AS (
    SELECT 'all' AS scope, * FROM vendor_summary
    UNION ALL
    SELECT 'profitable', * FROM profitable_summary
), numbers AS (
    SELECT scope,
        row_number() OVER () AS row_id,
        struct_pack(vendornumber, brand, purchaseprice) AS origin,
        COLUMNS(* EXCLUDE (scope, vendorname, description))::DECIMAL(21, 2)
    FROM scoped
)
SELECT *, (amount * 100)::HUGEINT AS cents
FROM (
    UNPIVOT numbers ON COLUMNS(* EXCLUDE (scope, row_id, origin))
    INTO NAME column_name VALUE amount
)
