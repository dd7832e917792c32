WITH $counting_steps
SELECT run_id, global_step, count(finite_loss) OVER logging_interval AS finite_losses,
       avg(finite_loss) OVER logging_interval AS mean_loss
FROM (
    SELECT run_id, global_step, if(isfinite(loss), loss, NULL) AS finite_loss,
           if(logging_steps > 0, logging_steps, 10) AS n
    FROM counting_steps LEFT JOIN train_runs USING (run_id)
    WHERE global_step > 0
)
WINDOW logging_interval AS (PARTITION BY run_id, (global_step - 1) // n)
QUALIFY global_step % n = 0
