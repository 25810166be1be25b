-- Dealer names that collapse to one name once lower-cased and trimmed.
WITH n AS (
    SELECT dealer,
           lower(regexp_replace(dealer, '^[ \t\n\r\f\v' || chr(160) || chr(8201) || ']+|[ \t\n\r\f\v'
                 || chr(160) || chr(8201) || ']+$', '', 'g')) AS normalized
    FROM listing_ads WHERE dealer IS NOT NULL AND dealer <> ''
)
SELECT normalized, list_sort(list(DISTINCT dealer)) AS variants, count(*) AS rows
FROM n GROUP BY normalized HAVING count(DISTINCT dealer) >= 2
