-- uses: flagged_brands
SELECT * EXCLUDE (sales_rank) FROM flagged_brands WHERE is_opportunity OR totalsalesdollars < 10000
