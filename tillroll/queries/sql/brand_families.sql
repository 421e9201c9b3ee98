WITH RECURSIVE named AS (SELECT DISTINCT name, barcode FROM stg_brands WHERE name <> 'UNKNOWN'),
links AS (
    SELECT a.name, b.name AS partner FROM named a JOIN named b ON lower(a.name) = lower(b.name)
    UNION
    SELECT a.name, b.name
    FROM named a
    JOIN named b ON a.barcode = b.barcode AND a.barcode <> 'UNKNOWN'
),
reachable AS (
    SELECT name, name AS member FROM named
    UNION
    SELECT reachable.name, links.partner FROM reachable JOIN links ON links.name = reachable.member
)
SELECT name, min(member) AS family_name, count(DISTINCT member) AS family_size
FROM reachable
GROUP BY name
