SELECT run_id, setting, 'below_one' AS problem
FROM train_runs UNPIVOT (value FOR setting IN (
    max_length, epochs, batch_size, gradient_accumulation, save_steps, save_total_limit,
    logging_steps, check_every))
WHERE value < 1
UNION ALL
SELECT run_id, 'memory_threshold', 'out_of_range' FROM train_runs
WHERE isnan(memory_threshold) OR memory_threshold < 0 OR memory_threshold > 1
UNION ALL
SELECT run_id, 'cpu_threshold', 'out_of_range' FROM train_runs
WHERE cpu_threshold < 0 OR cpu_threshold > 100
UNION ALL
SELECT run_id, 'model_name',
       'unknown_model' FROM train_runs ANTI JOIN base_models USING (model_name)
UNION ALL
SELECT run_id, 'max_length', 'exceeds_context' FROM train_runs JOIN base_models USING (model_name)
WHERE max_length > context_length
