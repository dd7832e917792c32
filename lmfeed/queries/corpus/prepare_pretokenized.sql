SELECT example_id, input_ids, attention_mask, labels FROM token_rows
