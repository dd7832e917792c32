WITH $plans,
paces AS (
    SELECT run_id, attempt, max(global_step) AS last_step, last_step - min(global_step) AS steps,
           epoch_us(arg_max(logged_at, global_step)) - epoch_us(arg_min(logged_at, global_step))
               AS micros
    FROM step_log GROUP BY run_id, attempt
    QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id)
)
SELECT run_id, attempt, last_step, total_steps,
       if(steps > 0 AND micros > 0, micros / 1e6 / steps, NULL) AS seconds_per_step,
       (total_steps - least(last_step, total_steps)) * seconds_per_step AS seconds_left
FROM paces LEFT JOIN plans USING (run_id)
