-- uses: scanned_purchases
WITH RECURSIVE links AS (
    SELECT DISTINCT one.user_id, other.user_id AS partner
    FROM scanned_purchases one
    JOIN scanned_purchases other ON one.purchase = other.purchase AND one.user_id <> other.user_id
),
reachable AS (
    SELECT user_id, user_id AS member FROM links
    UNION
    SELECT reachable.user_id, links.partner
    FROM reachable
    JOIN links ON links.user_id = reachable.member
)
SELECT user_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reachable
GROUP BY user_id
