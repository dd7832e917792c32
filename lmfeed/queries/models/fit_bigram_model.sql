WITH RECURSIVE $train_targets
SELECT input_id, target_id, count(*) AS pair_count,
       pair_count / sum(pair_count) OVER (PARTITION BY input_id) AS probability
FROM targets GROUP BY input_id, target_id
