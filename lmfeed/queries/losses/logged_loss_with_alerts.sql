WITH $actions
SELECT run_id, attempt, global_step, NOT log_due AS forced,
       avg(if(isfinite(loss), loss, NULL)) OVER (PARTITION BY run_id, attempt, entries_before)
           AS mean_loss
FROM (
    SELECT *, (alerted OR log_due)::INTEGER AS entry,
           sum(entry) OVER (PARTITION BY run_id, attempt ORDER BY global_step) - entry
               AS entries_before
    FROM actions
)
QUALIFY alerted OR log_due
