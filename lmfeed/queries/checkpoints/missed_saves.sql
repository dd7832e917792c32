WITH $checkpoints,
steps AS (
    SELECT DISTINCT run_id, global_step, coalesce(step, 0) AS saved_step,
           global_step > saved_step AND global_step % if(save_steps > 0, save_steps, 50) = 0
               AS is_missed
    FROM step_log
    LEFT JOIN (SELECT * FROM checkpoints WHERE newest_rank = 1) USING (run_id)
    LEFT JOIN train_runs USING (run_id)
)
SELECT run_id, saved_step, count(*) FILTER (is_missed) AS missed,
       min(global_step) FILTER (is_missed) AS first_missed,
       max(global_step) FILTER (is_missed) AS last_missed,
       max(global_step) - saved_step AS unsaved_steps
FROM steps GROUP BY run_id, saved_step HAVING missed > 0
