WITH $checkpoints
SELECT path, run_id, step, newest_rank, newest_rank <= kept_per_run AS keep FROM checkpoints
