-- The columns left out of the order follow from those in it.
-- uses: vendor_summary
SELECT
    row_number() OVER (
        ORDER BY totalpurchasedollars DESC, vendornumber, vendorname NULLS FIRST, brand,
            description NULLS FIRST, purchaseprice, actualprice, volume, totalpurchasequantity,
            grossprofit, profitmargin
    ) AS place,
    *
FROM vendor_summary
