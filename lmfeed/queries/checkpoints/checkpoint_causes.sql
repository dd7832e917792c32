WITH $checkpoints,
$checks,
$plans
SELECT path, run_id, step,
       CASE WHEN step > 0 AND step % if(save_steps > 0, save_steps, 50) = 0 THEN 'interval'
            WHEN EXISTS (
                SELECT 1 FROM checks
                WHERE alerting AND checks.run_id = checkpoints.run_id AND global_step = step
            ) THEN 'alert'
            WHEN step = total_steps THEN 'last_step'
            ELSE 'unexplained' END AS cause
FROM checkpoints
LEFT JOIN train_runs USING (run_id)
LEFT JOIN plans USING (run_id)
