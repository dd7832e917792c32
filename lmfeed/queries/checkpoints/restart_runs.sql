WITH $checkpoints,
$plans,
saved AS (
    SELECT run_id, arg_min(path, newest_rank) AS resume_path, max(step) AS step,
           count(*) FILTER (newest_rank > kept_per_run) AS surplus
    FROM checkpoints GROUP BY run_id
)
SELECT run_id, resume_path, coalesce(step, 0) AS resume_step, coalesce(surplus, 0) AS expired,
       if(steps_per_epoch > 0, greatest(max_steps - resume_step, 0), NULL) AS steps_left,
       resume_step // nullif(steps_per_epoch, 0) AS resume_epoch,
       resume_step % nullif(steps_per_epoch, 0) * effective_batch AS examples_to_skip
FROM plans LEFT JOIN saved USING (run_id)
