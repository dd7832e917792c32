WITH $checkpoints
SELECT run_id, step, path FROM checkpoints WHERE newest_rank = 1
