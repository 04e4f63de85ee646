-- uses: purchase_lines
WITH RECURSIVE named AS (
    SELECT DISTINCT vendornumber, nullif(vendorname, '') AS vendorname
    FROM purchase_lines
    WHERE vendornumber IS NOT NULL
), reach (vendornumber, member) AS (
    SELECT vendornumber, vendornumber FROM named
    UNION
    SELECT reach.vendornumber, there.vendornumber
    FROM reach
    JOIN named AS here ON here.vendornumber = reach.member
    JOIN named AS there USING (vendorname)
)
SELECT reach.vendornumber,
    min(member) AS group_id,
    count(DISTINCT member) AS group_size,
    count(DISTINCT vendorname) AS name_count
FROM reach
JOIN named ON named.vendornumber = reach.member
GROUP BY ALL
