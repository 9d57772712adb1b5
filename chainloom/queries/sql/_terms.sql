-- The terms that the other statements in this folder are written in.
WITH constants AS (
    SELECT '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef' AS signature,
        '0x' || repeat('0', 40) AS zero_address
),
main_mark AS (
    SELECT coalesce(arg_max(last_block, (updated_at, run_id)), 19000000) AS mark
    FROM extract_runs WHERE job_name = 'main' AND updated_at IS NOT NULL
),

-- The feed's messages and the rows that they stand for; id is a row's place in the feed.
messages AS (
    SELECT line_id, message,
        (row_number() OVER (PARTITION BY line_id ORDER BY place) - 1)::INT AS message_index,
        (message ->> '$.header.number')::BIGINT AS block_number,
        (message ->> '$.header.timestamp')::BIGINT AS sent_at
    FROM (SELECT line_id, try_cast(line AS JSON) AS doc FROM block_feed),
        unnest(if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc])) WITH ORDINALITY e(message, place)
    WHERE json_type(message) = 'OBJECT'
),
list_items AS (
    SELECT kind, line_id, message_index, (place - 1)::INT AS item_index, block_number, item,
        row_number() OVER (ORDER BY line_id, message_index, place) AS id,
        (item ->> 'transactionIndex')::BIGINT AS transaction_index,
        if(sent_at BETWEEN -62135596800 AND 253402300799, make_timestamp(sent_at * 1000000), NULL)
            AS sent_time
    FROM messages, (VALUES ('transactions'), ('traces'), ('logs')) kinds(kind),
        unnest((message -> kind) -> '$[*]') WITH ORDINALITY e(item, place)
),
items AS (
    FROM list_items LEFT JOIN (
        SELECT line_id, message_index, transaction_index,
            arg_max_null(item ->> 'hash', item_index) AS transaction_hash
        FROM list_items WHERE kind = 'transactions' GROUP BY ALL
    ) USING (line_id, message_index, transaction_index)
),
hex_numbers AS (
    SELECT text, if(text = '', '0', list_reduce(bits, lambda n, b: n + n + b)::VARCHAR) AS number
    FROM (
        SELECT text, right(repeat('0', 64) || replace(text, '0x', ''), 64) AS word,
            string_split(try(unhex(word))::BIT::VARCHAR, '')::BIGNUM[] AS bits
        FROM (
            SELECT unnest(item ->> ['value', 'gas', 'gasPrice', 'callValue']) AS text FROM items
            UNION SELECT left(data, 66) FROM raw_logs
            UNION SELECT left(return_data, 66) FROM metadata_calls
            UNION SELECT ''
        )
        WHERE regexp_full_match(text, '|(0x)?0*[0-9a-fA-F]{1,64}')
    )
),
feed_blocks AS (
    SELECT row_number() OVER (ORDER BY line_id, message_index) AS id, line_id, message_index,
        block_number AS number, sent_at AS timestamp, message ->> '$.header.hash' AS hash,
        message ->> '$.header.gasUsed' AS gas_used, message ->> '$.header.gasLimit' AS gas_limit
    FROM messages
),
feed_transactions AS (
    SELECT id, line_id, message_index, item_index, item ->> 'hash' AS hash, block_number,
        transaction_index, item ->> 'from' AS from_address, item ->> 'to' AS to_address,
        v.number AS value, g.number AS gas, p.number AS gas_price
    FROM items
    LEFT JOIN hex_numbers v ON v.text = coalesce(item ->> 'value', '')
    LEFT JOIN hex_numbers g ON g.text = coalesce(item ->> 'gas', '')
    LEFT JOIN hex_numbers p ON p.text = coalesce(item ->> 'gasPrice', '')
    WHERE kind = 'transactions'
),
feed_traces AS (
    SELECT id, sent_time, line_id, message_index, item_index, transaction_hash, block_number,
        concat('[', array_to_string(item -> '$.traceAddress[*]', ', '), ']') AS trace_address,
        item ->> 'callType' AS call_type, item ->> 'error' AS error,
        item ->> 'callFrom' AS from_address, item ->> 'callTo' AS to_address, number AS value
    FROM items LEFT JOIN hex_numbers ON text = coalesce(item ->> 'callValue', '')
    WHERE kind = 'traces'
),
feed_logs AS (
    SELECT id, sent_time, line_id, message_index, item_index, transaction_hash, block_number,
        (item ->> 'logIndex')::BIGINT AS log_index, item ->> 'address' AS address,
        item ->> 'data' AS data,
        concat('[', array_to_string(item -> '$.topics[*]', ', '), ']') AS topics
    FROM items WHERE kind = 'logs'
),

-- Every numeric text with its value as an amount of 38 digits and as a BIGINT.
quantities AS (
    SELECT text, bare, is_hex, is_decimal,
        try_cast(CASE
            WHEN is_hex THEN try_cast(left(bare, 66) AS UHUGEINT)::VARCHAR
            WHEN is_decimal THEN pieces['sign'] || '0' || ltrim(rpad(digits, point::INT, '0'), '0')
        END AS DECIMAL(38, 0)) AS amount,
        try_cast(amount AS BIGINT) AS whole
    FROM (
        SELECT text, trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare,
            regexp_full_match(bare, '0x[0-9a-fA-F]+') AS is_hex,
            regexp_extract(bare, '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$',
                ['sign', 'before', 'after', 'exponent']) AS pieces,
            pieces['before'] || pieces['after'] AS digits,
            digits != '' AS is_decimal,
            coalesce(try_cast(pieces['exponent'] AS DOUBLE), 0) AS exponent,
            least(greatest(len(pieces['before']) + exponent, 0), len(digits) + 39) AS point
        FROM (
            SELECT unnest([gas_used, gas_limit]) AS text FROM raw_blocks
            UNION SELECT unnest([value, gas, gas_price]) FROM raw_transactions
            UNION SELECT value FROM raw_traces
            UNION SELECT data FROM raw_logs
            UNION SELECT gas FROM feed_transactions
            UNION SELECT value FROM feed_traces
            UNION SELECT data FROM feed_logs
        )
    )
),

-- All rows of the raw tables and of the feed, typed, repeats included.
block_rows AS (
    SELECT b.* REPLACE (u.whole AS gas_used, l.whole AS gas_limit), number AS block_number,
        if(timestamp BETWEEN 0 AND 253402300799, make_timestamp(timestamp * 1000000), NULL)
            AS block_timestamp,
        block_timestamp::DATE AS activity_date
    FROM (SELECT false AS fed, * FROM raw_blocks
        UNION ALL BY NAME SELECT true AS fed, * FROM feed_blocks) b
    LEFT JOIN quantities u ON u.text = gas_used
    LEFT JOIN quantities l ON l.text = gas_limit
),
transaction_rows AS (
    SELECT t.* REPLACE (v.amount AS value, g.whole AS gas, p.whole AS gas_price)
    FROM (SELECT false AS fed, * FROM raw_transactions
        UNION ALL BY NAME SELECT true AS fed, * FROM feed_transactions) t
    LEFT JOIN quantities v ON v.text = value
    LEFT JOIN quantities g ON g.text = gas
    LEFT JOIN quantities p ON p.text = gas_price
),
-- Traces and logs are copies of each other if they have the same `copy_key`.
trace_rows AS (
    SELECT t.* REPLACE (amount AS value), coalesce(error, '') != '' AS failed,
        coalesce(lower(call_type) = 'call' AND NOT failed AND amount > 0, false) AS is_native,
        if(regexp_full_match(trace_address, '\s*\[\s*(-?\d+(\s*,\s*-?\d+)*)?\s*\]\s*'),
            try(trace_address::JSON::BIGINT[]), NULL) AS path,
        (transaction_hash, trace_address,
            if(transaction_hash IS NULL OR trace_address IS NULL, (fed, id), NULL)) AS copy_key
    FROM (SELECT false AS fed, * FROM raw_traces
        UNION ALL BY NAME SELECT true AS fed, * FROM feed_traces) t
    LEFT JOIN quantities ON text = value
),
log_rows AS (
    SELECT l.*, amount AS value,
        if(try(json_type(topics)) = 'ARRAY', try(topics ->> '$[*]'), NULL) AS words,
        words[1] = signature AS is_transfer,
        starts_with(topics, '["' || signature || '"') AS has_prefix,
        lower(address) AS token_address,
        '0x' || lower(words[2][27:66]) AS from_address,
        '0x' || lower(words[3][27:66]) AS to_address,
        '0x' || right(words[2], 40) AS sender, '0x' || right(words[3], 40) AS receiver,
        (transaction_hash, log_index,
            if(transaction_hash IS NULL OR log_index IS NULL, (fed, id), NULL)) AS copy_key
    FROM constants, (SELECT false AS fed, * FROM raw_logs
        UNION ALL BY NAME SELECT true AS fed, * FROM feed_logs) l
    LEFT JOIN quantities ON text = data
),

-- The first copies of the raw tables, and the transfers among them.
blocks AS (
    SELECT DISTINCT ON (number) * FROM block_rows WHERE NOT fed AND number IS NOT NULL ORDER BY id
),
block_times AS (SELECT block_number, block_timestamp, activity_date FROM blocks),
transactions AS (
    SELECT DISTINCT ON (hash) * FROM transaction_rows WHERE NOT fed AND hash IS NOT NULL ORDER BY id
),
traces AS (SELECT DISTINCT ON (copy_key) * FROM trace_rows WHERE NOT fed ORDER BY id),
logs AS (SELECT DISTINCT ON (copy_key) * FROM log_rows WHERE NOT fed ORDER BY id),
token_transfers AS (
    SELECT DISTINCT ON (copy_key) *, value::VARCHAR::BIGNUM AS big
    FROM log_rows WHERE NOT fed AND is_transfer ORDER BY id
),
transfers AS (
    SELECT id, transaction_hash, block_number, 'ETH' AS asset, lower(from_address) AS from_address,
        lower(to_address) AS to_address, value, value::VARCHAR::BIGNUM AS big
    FROM traces WHERE is_native
    UNION ALL
    SELECT id, transaction_hash, block_number, token_address, from_address, to_address, value, big
    FROM token_transfers
),
token_moves AS (
    FROM token_transfers
    WHERE value > 0 AND token_address IS NOT NULL
        AND from_address IS NOT NULL AND to_address IS NOT NULL
),
holdings AS (
    SELECT token_address, holder,
        try_cast(sum(if(holder = to_address, big, 0::BIGNUM))::VARCHAR AS DECIMAL(38)) AS received,
        try_cast(sum(if(holder = from_address, big, 0::BIGNUM))::VARCHAR AS DECIMAL(38)) AS sent,
        count(*) AS transfer_count, max(block_number) AS last_block
    FROM constants, token_moves, unnest(list_distinct([from_address, to_address])) parties(holder)
    WHERE holder != zero_address GROUP BY ALL
),
settled_payments AS (
    SELECT id AS trace_id, transaction_hash, block_number, lower(from_address) AS from_address,
        lower(to_address) AS to_address, value, len(path)::INT AS depth
    FROM traces t
    WHERE is_native AND NOT EXISTS (
        FROM traces above
        WHERE above.failed AND above.transaction_hash = t.transaction_hash
            AND len(above.path) < len(t.path) AND above.path = t.path[:len(above.path)]
    )
),
swaps AS (
    WITH nets AS (
        SELECT transaction_hash, t.block_number, lower(t.from_address) AS trader, asset,
            try_cast(sum(if(m.to_address = lower(t.from_address), big, 0::BIGNUM))::VARCHAR
                AS DECIMAL(38, 0))
            - try_cast(sum(if(m.from_address = lower(t.from_address), big, 0::BIGNUM))::VARCHAR
                AS DECIMAL(38, 0)) AS net
        FROM transactions t JOIN transfers m ON transaction_hash = hash
        WHERE m.value > 0 AND asset IS NOT NULL GROUP BY ALL
    )
    SELECT transaction_hash, block_number, trader, arg_min(asset, net) AS sold_asset,
        -min(net) AS sold_amount, arg_max(asset, net) AS bought_asset, max(net) AS bought_amount
    FROM nets GROUP BY ALL
    HAVING count(net) = count(*) AND count_if(net < 0) = 1 AND count_if(net > 0) = 1
),

-- Traces and Transfer logs in the columns of a fact. A first copy is a fact if it `counts`.
fact_candidates AS (
    SELECT *, value::DOUBLE / pow(10, decimals) AS transfer_value_normalized FROM (
        SELECT fed, id, run_id, sent_time, to_json(copy_key) AS copy_key, is_native AS counts,
            transaction_hash, block_number, from_address, to_address, value,
            'ETH' AS token_address, 'ETH' AS symbol, 18 AS decimals, 'internal' AS transfer_type
        FROM trace_rows
        UNION ALL
        SELECT fed, id, run_id, sent_time, to_json(copy_key), true,
            transaction_hash, block_number, from_address, to_address, value,
            token_address, symbol, decimals, 'erc20'
        FROM log_rows LEFT JOIN token_metadata USING (token_address) WHERE is_transfer
    )
),
facts AS (
    SELECT * EXCLUDE (fed, id, run_id, sent_time, copy_key, counts)
    FROM fact_candidates WHERE NOT fed
    QUALIFY counts AND id = min(id) OVER (PARTITION BY transfer_type, copy_key)
),
run_facts AS (
    SELECT * EXCLUDE (fed, id, sent_time, copy_key, counts)
    FROM fact_candidates WHERE NOT fed
    QUALIFY counts AND id = min(id) OVER (PARTITION BY run_id, transfer_type, copy_key)
),
run_outcomes AS (
    SELECT run_id, first_block, last_block, count(transfer_type) AS fact_count,
        count(*) FILTER (transfer_value_normalized < 0) AS negative_values,
        count(transfer_type) FILTER (transaction_hash IS NULL) AS null_hashes,
        CASE
            WHEN run_id NOT IN (
                SELECT run_id FROM raw_blocks INTERSECT SELECT run_id FROM raw_transactions
                INTERSECT SELECT run_id FROM raw_traces INTERSECT SELECT run_id FROM raw_logs
            ) THEN 'skipped'
            WHEN negative_values + null_hashes > 0 THEN 'failed'
            ELSE 'loaded'
        END AS status
    FROM extract_runs LEFT JOIN run_facts USING (run_id) GROUP BY run_id, first_block, last_block
),

-- The latest answer to each metadata call, and the tokens that these describe.
answers AS (
    SELECT DISTINCT ON (token, call_name) lower(token_address) AS token, call_name, success,
        if(success AND regexp_full_match(return_data, '0x([0-9a-fA-F]{2})+'), return_data[3:], NULL)
            AS digits
    FROM metadata_calls ORDER BY call_id DESC
),
answer_texts AS (
    SELECT *, 2 * try_cast('0x' || digits[:64] AS INT)::BIGINT + 64 AS start,
        2 * try_cast('0x' || digits[start - 63:start] AS INT)::BIGINT AS size,
        start + (size + 63) // 64 * 64 AS stop,
        if(len(digits) >= stop AND trim(digits[start + size + 1:stop], '0') = '',
            try(decode(unhex(digits[start + 1:start + size]))), NULL) AS prefixed,
        decode(unhex(regexp_extract(digits, '^([^0].|0[^0])*')), 'ignore') AS terminated,
        regexp_replace(coalesce(prefixed, terminated), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            AS label,
        try_cast('0x' || if(digits LIKE repeat('0', 62) || '__%', digits[:64], digits) AS INT)
            AS small_number
    FROM answers
),
decoded_tokens AS (
    SELECT token AS token_address,
        max(label) FILTER (call_name = 'name') AS token_name,
        max(label) FILTER (call_name = 'symbol') AS symbol,
        if(bool_or(success AND call_name = 'decimals'),
            max(small_number) FILTER (call_name = 'decimals'), 18) AS decimals,
        max(number) FILTER (call_name = 'totalSupply') AS total_supply,
        if(total_supply IS NULL, 'derived', 'onchain') AS supply_source
    FROM answer_texts LEFT JOIN hex_numbers ON text = '0x' || digits[:64] GROUP BY token
),
known_tokens AS (SELECT lower(token_address) AS token_address FROM token_metadata),
new_tokens AS (FROM decoded_tokens ANTI JOIN known_tokens USING (token_address))
