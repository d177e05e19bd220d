SELECT *
FROM changes
QUALIFY changed_at >= TIMESTAMP '2021-07-01' OR 1 = row_number() OVER (
    PARTITION BY entity_id, changed_at >= TIMESTAMP '2021-07-01'
    ORDER BY changed_at DESC, change_id DESC
)
