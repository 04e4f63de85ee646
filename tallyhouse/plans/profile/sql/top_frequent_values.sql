-- uses: category_value_counts
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category)::INT AS place,
    category,
    row_count
FROM category_value_counts
QUALIFY place <= 10
