-- uses: valid_sales
SELECT vendornumber, brand, salesquantity, salesdollars, salesprice, excisetax, store, salesdate
FROM valid_sales
