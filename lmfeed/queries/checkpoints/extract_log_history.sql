WITH $states
SELECT run_id, step, loss, learning_rate, epoch, path FROM loss_entries
WHERE global_step IS NOT NULL AND step IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, step ORDER BY global_step DESC, path DESC, place DESC) = 1
