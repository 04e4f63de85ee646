-- uses: vendor_summary
SELECT * FROM vendor_summary WHERE least(grossprofit, profitmargin, totalsalesquantity) > 0
