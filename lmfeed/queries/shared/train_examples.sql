texts AS (SELECT example_id AS key, content AS text FROM code_files WHERE split = 'train'),
$encoded
