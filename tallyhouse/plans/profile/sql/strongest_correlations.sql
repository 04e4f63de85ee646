-- uses: correlation_matrix
SELECT
    (row_number() OVER (ORDER BY round(abs(r), 9) DESC, column_a, column_b))::INTEGER AS place,
    column_a,
    column_b,
    r,
    r::DECIMAL(3, 2)::VARCHAR AS r_label
FROM correlation_matrix
WHERE column_a < column_b
    AND r IS NOT NULL
    AND NOT list_has_any([column_a, column_b], ['vendornumber', 'brand'])
QUALIFY place <= 10
