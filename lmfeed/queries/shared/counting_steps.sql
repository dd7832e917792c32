counting_steps AS (
    SELECT * FROM step_log
    QUALIFY row_number() OVER (PARTITION BY run_id, global_step ORDER BY attempt DESC) = 1
)
