WITH RECURSIVE texts AS (SELECT example_id AS key, content AS text FROM code_files),
$encoded
SELECT split, lang, count(*) AS files, sum(e.tokens)::BIGINT AS tokens,
       sum(len(kept))::BIGINT AS kept_tokens, 256 * files - kept_tokens AS pad_slots,
       sum(e.targets)::BIGINT AS targets, count(*) FILTER (e.tokens > 256) AS truncated_files,
       count(*) FILTER (e.targets = 0) AS files_without_target,
       kept_tokens / nullif(sum(e.tokens), 0) AS kept_share
FROM code_files JOIN examples e ON key = example_id
GROUP BY split, lang
