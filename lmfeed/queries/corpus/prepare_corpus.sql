WITH RECURSIVE $train_examples
SELECT key AS example_id, input_ids, attention_mask, input_ids AS labels FROM examples
