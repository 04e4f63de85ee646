-- uses: valid_sales
SELECT vendornumber, brand,
    sum(salesquantity)::BIGINT AS totalsalesquantity,
    sum(salesdollars)::DECIMAL(18, 2) AS totalsalesdollars,
    sum(salesprice)::DECIMAL(18, 2) AS totalsalesprice,
    sum(excisetax)::DECIMAL(18, 2) AS totalexcisetax
FROM valid_sales
GROUP BY ALL
