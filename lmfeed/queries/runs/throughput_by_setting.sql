WITH $timed_steps,
shapes AS (
    SELECT run_id, model_name, if(max_length > 0, max_length, 256) AS length,
           length::DOUBLE * if(batch_size > 0, batch_size, 1)
               * if(gradient_accumulation > 0, gradient_accumulation, 4) AS slots
    FROM train_runs
)
SELECT device, model_name, length AS max_length, count(DISTINCT run_id) AS runs,
       count(*) AS timed_steps, avg(micros) / 1e6 AS seconds_per_step,
       sum(slots) / (sum(micros) / 1e6) AS slots_per_second
FROM timed_steps JOIN run_launches USING (run_id, attempt) JOIN shapes USING (run_id)
GROUP BY device, model_name, length
