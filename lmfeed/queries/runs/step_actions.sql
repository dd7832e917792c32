WITH $actions
SELECT run_id, attempt, global_step, alerted, alerted OR save_due AS should_save,
       alerted OR log_due AS should_log
FROM actions
