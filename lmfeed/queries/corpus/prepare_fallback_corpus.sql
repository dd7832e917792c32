WITH RECURSIVE texts AS (SELECT doc_id AS key, text FROM documents),
$encoded
SELECT key AS example_id, input_ids, attention_mask, input_ids AS labels FROM examples
