-- uses: receipt_totals
SELECT receipt_id, rule
FROM (
    SELECT
        receipt_id,
        user_id IS NULL OR user_id NOT IN (SELECT user_id FROM stg_users) AS unknown_user,
        create_date > date_scanned AS created_after_scan,
        purchase_date > date_scanned AS purchased_after_scan,
        date_scanned > finished_date AS scanned_after_finish,
        total_spent < 0 AS negative_spend,
        purchased_item_count < 0 AS negative_item_count,
        points_earned < 0 AS negative_points,
        purchased_item_count <> actual_count AS item_count_mismatch
    FROM receipt_totals
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (receipt_id))))
WHERE broken
