WITH $counting_steps,
results AS (
    SELECT run_id, max(global_step) FILTER (isfinite(loss)) AS last_step,
           list_avg((list(loss ORDER BY global_step DESC) FILTER (isfinite(loss)))[:10])
               AS final_loss,
           coalesce(max(global_step) FILTER (NOT isfinite(loss)) > last_step, false) AS diverged
    FROM counting_steps GROUP BY run_id HAVING last_step IS NOT NULL
)
SELECT run_id, dataset_id, model_name, last_step, final_loss, diverged,
       row_number() OVER (
           PARTITION BY dataset_id, model_name ORDER BY diverged, round(final_loss, 8), run_id
       ) AS loss_rank
FROM results JOIN train_runs USING (run_id)
