-- uses: valid_invoices
SELECT vendornumber, sum(freight)::DECIMAL(18, 2) AS freightcost FROM valid_invoices GROUP BY ALL
