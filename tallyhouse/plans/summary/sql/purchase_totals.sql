-- uses: valid_purchases, price_entries
SELECT vendornumber, vendorname, line.brand, description, purchaseprice,
    price AS actualprice,
    volume,
    sum(quantity)::BIGINT AS totalpurchasequantity,
    sum(dollars)::DECIMAL(18, 2) AS totalpurchasedollars
FROM valid_purchases AS line
JOIN price_entries USING (brand_text)
GROUP BY 1, 2, 3, 4, 5, 6, 7, volume_text
