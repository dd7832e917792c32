WITH $counting_steps,
fits AS (
    SELECT run_id, count(*) AS points, regr_slope(ln(loss), ln(global_step)) AS slope,
           regr_intercept(ln(loss), ln(global_step)) AS intercept
    FROM counting_steps WHERE global_step > 0 AND loss > 0 AND isfinite(loss)
    GROUP BY run_id HAVING points >= 20
)
SELECT fits.*,
       exp(intercept + slope * ln(if(trainer_max_steps > 0, trainer_max_steps, NULL)))
           AS forecast_loss
FROM fits LEFT JOIN train_runs USING (run_id)
