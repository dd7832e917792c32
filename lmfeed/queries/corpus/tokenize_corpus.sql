WITH RECURSIVE texts AS (SELECT example_id AS key, content AS text FROM code_files),
$encoded
SELECT key AS example_id, ids AS token_ids, len(ids)::INTEGER AS token_count FROM encoded
