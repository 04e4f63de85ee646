-- uses: summary_values, summary_fences
SELECT column_name, origin.vendornumber, origin.brand, origin.purchaseprice,
    amount AS outlier_value,
    CASE WHEN cents < fence_low THEN 'low' ELSE 'high' END AS side
FROM summary_values
JOIN summary_fences USING (scope, column_name)
WHERE cents NOT BETWEEN fence_low AND fence_high
