-- uses: valid_purchases, price_entries
SELECT vendornumber, line.brand, purchaseprice, quantity, dollars, price AS actualprice, volume
FROM valid_purchases AS line
JOIN price_entries USING (brand_text)
