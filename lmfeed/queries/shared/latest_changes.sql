latest_changes AS (
    SELECT *, split = 'train' AND NOT is_deleted AS wanted FROM code_changes
    QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY changed_at DESC, change_id DESC) = 1
)
