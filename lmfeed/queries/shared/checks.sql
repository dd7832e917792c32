-- checks: the samples that the resource monitor looks at.
checks AS (
    SELECT DISTINCT run_id, attempt, global_step, mem_available, mem_total, cpu_percent,
           if(mem_total = 0, 1, mem_available / mem_total) AS mem_fraction,
           mem_fraction < coalesce(memory_threshold, 0.12)
               AND isnan(memory_threshold) IS NOT TRUE AS low_memory,
           cpu_percent >= coalesce(cpu_threshold, 95) AS high_cpu,
           low_memory OR high_cpu AS alerting
    FROM resource_samples LEFT JOIN train_runs USING (run_id)
    WHERE global_step > resumed_from
      AND (global_step - resumed_from) % if(check_every > 0, check_every, 50) = 0
      AND mem_available IS NOT NULL AND mem_total IS NOT NULL AND isfinite(cpu_percent)
)
