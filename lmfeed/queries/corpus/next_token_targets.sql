WITH RECURSIVE $train_targets
SELECT * FROM targets
