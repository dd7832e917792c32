WITH selected AS (
    SELECT example_id, split, content FROM code_files
    WHERE split IN ('train', 'validation')
    QUALIFY split = 'validation'
         OR row_number() OVER (PARTITION BY split ORDER BY example_id)
            <= round_even(count(*) OVER (PARTITION BY split) / 10, 0)
)
SELECT row_number() OVER (ORDER BY split, example_id) - 1 AS position, * FROM selected
