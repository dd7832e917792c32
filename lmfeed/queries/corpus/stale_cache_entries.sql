WITH RECURSIVE $latest_changes,
pairs AS (
    SELECT c.example_id, wanted, f.example_id IS NOT NULL AS cached,
           f.content AS before, c.content AS after
    FROM latest_changes c
    LEFT JOIN code_files f ON f.example_id = c.example_id AND f.split = 'train'
),
texts AS (
    SELECT 'before' || example_id AS key, before AS text FROM pairs
    UNION ALL
    SELECT 'after' || example_id, after FROM pairs
),
$encoded
SELECT example_id,
       CASE WHEN NOT cached THEN 'missing' WHEN NOT wanted THEN 'orphaned'
            WHEN b.kept = a.kept THEN 'unaffected' ELSE 'stale' END AS status
FROM pairs
JOIN examples b ON b.key = 'before' || example_id
JOIN examples a ON a.key = 'after' || example_id
WHERE cached OR wanted
