WITH RECURSIVE $batches,
$checkpoints
SELECT * FROM batches
WHERE global_step > (SELECT coalesce(max(step), 0) FROM checkpoints WHERE run_id = 'run-main')
