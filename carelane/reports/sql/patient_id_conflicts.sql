-- uses: staged_ids
SELECT r_number, count(DISTINCT nhs_number) AS spellings, count(DISTINCT number) AS numbers,
    if(numbers = 1, 'spacing', 'different ids') AS conflict,
    first(number ORDER BY uses DESC, number) AS usual_nhs_number,
    string_agg(DISTINCT source, ';' ORDER BY source) AS sources
FROM (
    SELECT *, replace(nhs_number, ' ', '') AS number, count(*) OVER (PARTITION BY r_number, number) AS uses
    FROM staged_ids
    WHERE r_number IS NOT NULL AND nhs_number IS NOT NULL)
GROUP BY r_number
HAVING spellings > 1
