-- uses: staged_ids
WITH RECURSIVE together AS (
    SELECT DISTINCT list_filter(
        [replace('R:' || r_number, ' ', ''), replace('N:' || nhs_number, ' ', ''), replace('P:' || pas_number, ' ', '')],
        lambda id: length(id) > 2 AND id != 'N:0000000000' AND NOT starts_with(id, 'R:ZZZZ')) AS ids
    FROM staged_ids
), links AS MATERIALIZED (
    SELECT DISTINCT a, unnest(ids) AS b FROM (SELECT ids, unnest(ids) AS a FROM together)
), reached (identifier, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reached JOIN links ON a = identifier WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(*) FILTER (starts_with(identifier, 'R:')) OVER (PARTITION BY cluster_id) AS r_numbers
FROM (SELECT identifier, min(origin) AS cluster_id FROM reached GROUP BY identifier)
