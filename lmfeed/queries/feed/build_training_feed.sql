WITH RECURSIVE $batches
SELECT * FROM batches
