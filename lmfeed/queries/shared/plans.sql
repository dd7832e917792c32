plans AS (
    SELECT run_id, total_examples, trainer_max_steps,
           if(least(batch_size, gradient_accumulation, epochs, 1) = 1,
              coalesce(batch_size, 1)::BIGINT * coalesce(gradient_accumulation, 4),
              NULL) AS effective_batch,
           if(total_examples >= 0,
              (total_examples + effective_batch - 1) // effective_batch, NULL) AS steps_per_epoch,
           steps_per_epoch * coalesce(epochs, 2) AS max_steps,
           if(trainer_max_steps > 0, trainer_max_steps, max_steps) AS total_steps
    FROM train_runs
)
