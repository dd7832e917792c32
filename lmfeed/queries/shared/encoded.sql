-- encoded(key, ids): byte-level BPE of texts(key, text), which must not hold U+E000.
ranks AS (
    SELECT hex(from_base64(token)) AS symbol, id
    FROM read_csv('$ranks_file', delim = ' ', header = false, quote = '',
                  columns = {'token': 'VARCHAR', 'id': 'INTEGER'})
),
passages AS (
    SELECT key, generate_subscripts(parts, 1) AS passage, len(parts) AS passages,
           unnest(parts) AS text
    FROM (SELECT key, string_split(coalesce(text, ''), '<|endoftext|>') AS parts FROM texts)
),
-- RE2 has no look-ahead, so U+E000 marks the white space that belongs with what follows it.
pieces AS (
    SELECT key, passage, generate_subscripts(found, 1) AS place, unnest(found) AS piece
    FROM (
        SELECT key, passage, regexp_extract_all(
            regexp_replace(text, '([\s\x0B\x{85}\p{Z}][^\s\x0B\x{85}\p{Z}])', chr(57344) || '\1',
                'g'),
            '''(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\x0B\x{85}\p{Z}\p{L}\p{N}\x{E000}]+'
                || '|[\s\x0B\x{85}\p{Z}]+') AS found
        FROM passages
    )
),
merging(piece, symbols) AS (
    SELECT piece, regexp_extract_all(hex(encode(piece)), '..')
    FROM (SELECT DISTINCT piece FROM pieces)
    UNION ALL
    SELECT piece, symbols[:i - 1] || [symbols[i] || symbols[i + 1]] || symbols[i + 2:]
    FROM merging
    JOIN (
        SELECT piece, arg_min(i, id::BIGINT * 10000000 + i) AS i
        FROM (
            SELECT piece, generate_subscripts(symbols, 1) AS i,
                   unnest(symbols) || unnest(symbols[2:]) AS symbol
            FROM merging
        )
        JOIN ranks USING (symbol)
        GROUP BY piece
    ) USING (piece)
),
piece_ids AS (
    SELECT piece, list(id ORDER BY i) AS ids
    FROM (
        SELECT piece, generate_subscripts(symbols, 1) AS i, unnest(symbols) AS symbol
        FROM (SELECT piece, arg_min(symbols, len(symbols)) AS symbols FROM merging GROUP BY piece)
    )
    JOIN ranks USING (symbol)
    GROUP BY piece
),
encoded AS MATERIALIZED (
    SELECT key, flatten(list(ids ORDER BY passage, place NULLS LAST)) AS ids
    FROM (
        SELECT key, passage, place, ids FROM pieces JOIN piece_ids USING (piece)
        UNION ALL
        SELECT key, passage, NULL, if(passage < passages, [50256], []) FROM passages
    )
    GROUP BY key
),
-- examples: the first 256 ids of each text, as kept and as padded.
examples AS (
    SELECT key, len(ids) AS tokens, ids[:256] AS kept,
           list_resize(kept, 256, 50256) AS input_ids,
           list_resize([1 FOR id IN kept], 256, 0) AS attention_mask,
           len([id FOR id IN kept[2:] IF id != 50256]) AS targets
    FROM encoded
)
