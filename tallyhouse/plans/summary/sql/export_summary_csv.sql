-- CSV cannot tell null text from empty text; all else survives.
-- uses: vendor_summary
SELECT * REPLACE (coalesce(vendorname, '') AS vendorname, coalesce(description, '') AS description)
FROM vendor_summary
