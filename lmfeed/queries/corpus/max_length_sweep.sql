WITH RECURSIVE $train_examples
SELECT length::INTEGER AS max_length,
       sum(if(tokens > length, length, coalesce(tokens, 0)))::BIGINT AS kept_tokens,
       sum(greatest(tokens - length, 0))::BIGINT AS lost_tokens,
       sum(greatest(length - tokens, 0))::BIGINT AS pad_slots,
       count(*) FILTER (tokens > length) AS truncated_files
FROM range(1, 1025) AS candidates(length) LEFT JOIN examples ON true
GROUP BY length
