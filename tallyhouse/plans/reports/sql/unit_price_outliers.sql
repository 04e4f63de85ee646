-- uses: fenced_unit_prices
SELECT order_size, vendornumber, brand, purchaseprice, totalpurchasequantity, unit_purchase_price,
    side
FROM fenced_unit_prices
WHERE side IS NOT NULL
