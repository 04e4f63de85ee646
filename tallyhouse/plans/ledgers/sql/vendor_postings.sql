-- Every valid line as an amount of its vendor on its day.
-- uses: valid_purchases, valid_sales, valid_invoices
SELECT vendornumber, receivingdate AS posted, dollars AS spend FROM valid_purchases
UNION ALL BY NAME
SELECT vendornumber, salesdate AS posted, salesdollars AS revenue, excisetax AS excise
FROM valid_sales
UNION ALL BY NAME
SELECT vendornumber, invoicedate AS posted, freight FROM valid_invoices
