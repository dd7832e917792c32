$checks,
actions AS (
    SELECT run_id, attempt, global_step, loss, coalesce(alerting, false) AS alerted,
           global_step > 0 AND global_step % if(save_steps > 0, save_steps, 50) = 0 AS save_due,
           global_step > 0 AND global_step % if(logging_steps > 0, logging_steps, 10) = 0 AS log_due
    FROM (SELECT DISTINCT * FROM step_log)
    LEFT JOIN checks USING (run_id, attempt, global_step)
    LEFT JOIN train_runs USING (run_id)
)
