WITH RECURSIVE $train_examples,
$schedule
SELECT global_step, epoch, count(*) AS micro_batches, count(*) AS examples,
       sum(len(kept))::BIGINT AS real_tokens, sum(targets)::BIGINT AS targets,
       (sum(real_tokens) OVER (ORDER BY global_step))::BIGINT AS tokens_seen
FROM schedule JOIN examples ON key = example_id
GROUP BY global_step, epoch
