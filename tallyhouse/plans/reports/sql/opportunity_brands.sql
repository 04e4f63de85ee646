-- uses: flagged_brands
SELECT row_number() OVER (ORDER BY profitmargin DESC, description) AS place,
    * EXCLUDE (is_opportunity)
FROM flagged_brands
WHERE is_opportunity
