WITH $checkpoints
SELECT path, run_id, step, newest_rank = 1 AS is_latest FROM checkpoints
