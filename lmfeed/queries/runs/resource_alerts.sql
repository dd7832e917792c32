WITH $checks
SELECT run_id, attempt, global_step, mem_fraction, cpu_percent, low_memory, high_cpu
FROM checks WHERE alerting
