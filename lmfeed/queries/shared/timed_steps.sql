timed_steps AS (
    SELECT DISTINCT s.run_id, s.attempt, s.global_step,
           epoch_us(s.logged_at) - epoch_us(p.logged_at) AS micros
    FROM step_log s
    JOIN step_log p
      ON p.run_id = s.run_id AND p.attempt = s.attempt AND p.global_step = s.global_step - 1
    WHERE s.logged_at > p.logged_at
)
