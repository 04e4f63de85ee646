-- The purchases that count.
-- uses: purchase_lines
SELECT * FROM purchase_lines WHERE reject_reason IS NULL
