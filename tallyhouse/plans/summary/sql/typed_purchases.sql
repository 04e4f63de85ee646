-- uses: purchase_lines
SELECT vendornumber, vendorname, brand, description, purchaseprice, quantity, dollars,
    receivingdate, reject_reason
FROM purchase_lines
