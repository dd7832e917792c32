WITH $plans
SELECT run_id, effective_batch, steps_per_epoch, max_steps,
       if(trainer_max_steps > 0, trainer_max_steps - max_steps, NULL) AS trainer_gap
FROM plans
