SELECT run_id, attempt,
       lag(global_step, 1, resumed_from) OVER (PARTITION BY run_id,
           attempt ORDER BY global_step) + 1
           AS first_step,
       global_step - 1 AS last_step, global_step - first_step AS missing_steps
FROM step_log JOIN run_launches USING (run_id, attempt)
WHERE global_step > resumed_from
QUALIFY missing_steps > 0
