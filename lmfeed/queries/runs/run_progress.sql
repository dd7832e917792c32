WITH $plans
SELECT run_id, current_step, total_steps, current_step / nullif(total_steps, 0) AS fraction_done,
       last_loss, if(isnan(last_loss), 'nan', coalesce(printf('%.4f', last_loss), '-')) AS loss_text
FROM (
    SELECT run_id, max(global_step) AS current_step,
           arg_max(loss, [global_step, attempt]) AS last_loss
    FROM step_log GROUP BY run_id
)
LEFT JOIN plans USING (run_id)
