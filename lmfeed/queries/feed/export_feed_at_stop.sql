WITH RECURSIVE $train_examples,
$schedule,
stopped AS (
    SELECT coalesce(max([attempt, global_step])[2], 0) AS step
           FROM step_log WHERE run_id = 'run-main'
)
SELECT (global_step + 49) // 50 AS save_interval, 'manual-step' || step AS folder,
       min(global_step) AS first_step, max(global_step) AS last_step, count(*) AS examples,
       sum(len(kept))::BIGINT AS real_tokens,
       arg_min(example_id, [epoch, pos]) AS first_example_id,
       arg_max(example_id, [epoch, pos]) AS last_example_id
FROM schedule JOIN examples ON key = example_id JOIN stopped ON global_step <= step
GROUP BY save_interval, folder
