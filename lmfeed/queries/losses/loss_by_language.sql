WITH RECURSIVE $train_examples,
$counting_steps,
$schedule
SELECT epoch, lang, count(*) AS visits, sum(e.targets)::BIGINT AS targets,
       sum(loss * e.targets) / nullif(sum(e.targets), 0) AS mean_loss
FROM schedule JOIN examples e ON key = example_id JOIN counting_steps USING (global_step)
WHERE run_id = 'run-main' AND isfinite(loss)
GROUP BY epoch, lang
