-- uses: summary_by_spend
SELECT * REPLACE (place::INTEGER AS place) FROM summary_by_spend WHERE place <= 10
