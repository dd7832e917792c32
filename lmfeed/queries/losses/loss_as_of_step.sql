WITH $counting_steps
SELECT s.run_id, s.global_step, earlier.global_step AS loss_step, earlier.loss AS shown_loss
FROM counting_steps s
ASOF LEFT JOIN (SELECT * FROM counting_steps WHERE loss IS NOT NULL) earlier
  ON earlier.run_id = s.run_id AND earlier.global_step < s.global_step
