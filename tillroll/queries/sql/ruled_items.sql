-- Every staged line with the lowest keyword rule that it matches.
SELECT
    *,
    (SELECT min(rule_id) FROM keyword_rules WHERE contains(lower(description), lower(keyword)))
        AS rule_id
FROM stg_items
