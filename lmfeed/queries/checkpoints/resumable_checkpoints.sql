WITH $checkpoints,
$states
SELECT c.run_id, arg_min(path, newest_rank) AS latest_path, max(step) AS latest_step,
       arg_min(path, newest_rank) FILTER (global_step = step) AS sound_path,
       coalesce(max(step) FILTER (global_step = step), 0) AS sound_step,
       latest_step - sound_step AS steps_at_risk
FROM checkpoints c LEFT JOIN states USING (path)
GROUP BY c.run_id
