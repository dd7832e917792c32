WITH RECURSIVE $train_examples
SELECT key AS example_id, input_ids, attention_mask,
       [if(id = 50256, -100, id) FOR id IN input_ids] AS labels
FROM examples
