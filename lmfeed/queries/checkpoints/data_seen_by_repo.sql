WITH $checkpoints,
$schedule,
visits AS (
    SELECT *, global_step <= (
        SELECT coalesce(max(step), 0) FROM checkpoints WHERE run_id = 'run-main') AS consumed
    FROM schedule
)
SELECT repo_name, count(DISTINCT example_id) AS files,
       count(*) FILTER (consumed) AS consumed_visits,
       count(DISTINCT example_id) FILTER (NOT consumed) AS pending_files,
       min(global_step) FILTER (consumed) AS first_seen_step,
       max(global_step) FILTER (consumed) AS last_seen_step
FROM visits GROUP BY repo_name
