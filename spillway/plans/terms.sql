-- The terms that the queries' SQL is written in, for DuckDB over views named after the input tables.
-- They are stated as plainly as possible, without regard for speed, to check the Spark jobs against.
WITH

-- The request log.

requests AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM (SELECT DISTINCT * FROM ingest_requests)
),
posted_payloads AS (
    SELECT
        * EXCLUDE (element),
        CASE
            WHEN json_type(element) = 'VARCHAR' THEN 'text'
            WHEN json_exists(element, '$.payload') THEN 'retry'
            ELSE 'other'
        END AS form,
        CASE form
            WHEN 'text' THEN element ->> '$'
            WHEN 'retry' THEN element ->> '$.payload'
            ELSE coalesce(element::VARCHAR, 'null')
        END AS payload
    FROM (
        SELECT
            request_id, received_at, topic, event_key,
            unnest(range(len(elements)))::INTEGER AS pos, unnest(elements) AS element
        FROM requests
    )
),
messages AS (
    SELECT
        *, click ->> '$.id' AS message_id, click ->> '$.link' AS link,
        CASE WHEN json_type(click, '$.time') LIKE '%BIGINT' AND time BETWEEN 0 AND 253402300799999
            THEN time END AS time_ms
    FROM (
        SELECT *, TRY_CAST(payload AS JSON) AS click, TRY_CAST(click ->> '$.time' AS BIGINT) AS time
        FROM posted_payloads
    )
),
statuses AS (
    SELECT
        * EXCLUDE (elements), len(elements) AS message_count,
        CASE
            WHEN elements IS NULL THEN 'rejected'
            WHEN endpoint = 'fallback' AND NOT broker_reachable THEN 'bypassed'
            WHEN request_id IN (SELECT request_id FROM messages WHERE message_id IS NULL) THEN 'rejected'
            ELSE 'attempted'
        END AS status
    FROM requests
),
reports AS (
    SELECT d.*, r.received_at, r.topic AS request_topic, epoch_us(reported_at) - epoch_us(received_at) AS delay_us
    FROM (SELECT DISTINCT * FROM delivery_reports) d LEFT JOIN requests r USING (request_id)
),
acks AS (
    SELECT request_id, message_id, min(reported_at) AS acked_at
    FROM reports
    WHERE error_text IS NULL AND delay_us BETWEEN 0 AND 20000000
    GROUP BY ALL
),
-- One row per attempted request and distinct id, from the id's last copy.
sent AS (
    SELECT m.*, acked_at, count(*) OVER one_id AS copies, min(pos) OVER one_id AS first_pos
    FROM messages m LEFT JOIN acks USING (request_id, message_id)
    WHERE request_id IN (SELECT request_id FROM statuses WHERE status = 'attempted')
    WINDOW one_id AS (PARTITION BY request_id, message_id)
    QUALIFY pos = max(pos) OVER one_id
),
outcomes AS (
    SELECT
        s.*, id_count, coalesce(failures, 0) AS failed_count,
        CASE
            WHEN status = 'rejected' THEN 'rejected'
            WHEN status = 'bypassed' THEN 'stored'
            WHEN failed_count = 0 THEN 'delivered'
            WHEN endpoint = 'fallback' AND failed_count = message_count THEN 'stored'
            ELSE 'returned'
        END AS outcome,
        CASE WHEN outcome = 'returned' THEN failed_ids ELSE [] END AS returned_ids
    FROM statuses s
    LEFT JOIN (
        SELECT
            request_id, count(*) AS id_count, count(*) FILTER (acked_at IS NULL) AS failures,
            list(message_id ORDER BY first_pos) FILTER (acked_at IS NULL) AS failed_ids
        FROM sent GROUP BY ALL
    ) USING (request_id)
),
stored_messages AS (
    SELECT * FROM messages WHERE request_id IN (SELECT request_id FROM outcomes WHERE outcome = 'stored')
),

-- The fallback store.

store_lines AS (
    SELECT
        *,
        CASE
            WHEN try(json_type(line)) = 'OBJECT' THEN 'record'
            WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
            ELSE 'broken'
        END AS kind
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (
            SELECT
                file_path, topic, written_at, string_split(file_text, chr(10)) AS lines,
                (row_number() OVER (ORDER BY written_at, file_path) - 1) // 100 AS round_no
            FROM fallback_files
        )
    )
),
stored_records AS (
    SELECT
        *, click ->> '$.id' AS message_id, click ->> '$.link' AS link,
        CASE WHEN json_type(click, '$.time') LIKE '%BIGINT' AND time BETWEEN 0 AND 253402300799999
            THEN time END AS time_ms
    FROM (
        SELECT
            *, TRY_CAST(line AS JSON) ->> '$.key' AS msg_key, TRY_CAST(line AS JSON) ->> '$.value' AS msg_value,
            TRY_CAST(msg_value AS JSON) AS click, TRY_CAST(click ->> '$.time' AS BIGINT) AS time
        FROM store_lines WHERE kind = 'record'
    )
),

-- The click log.

logged_clicks AS (
    SELECT
        *, try(decode(msg_key)) AS event_key, click ->> '$.id' AS message_id, click ->> '$.link' AS link,
        CASE WHEN json_type(click, '$.time') LIKE '%BIGINT' AND time BETWEEN 0 AND 253402300799999
            THEN time END AS time_ms
    FROM (
        SELECT
            *, TRY_CAST(try(decode(msg_value)) AS JSON) AS click, TRY_CAST(click ->> '$.time' AS BIGINT) AS time
        FROM click_log
    )
),
first_clicks AS (
    SELECT * FROM logged_clicks WHERE message_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, message_id ORDER BY log_time, log_partition, log_offset) = 1
),

-- The change log.

envelopes AS (
    SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS envelope, envelope ->> '$.payload.op' AS op
    FROM visit_change_log
),
decoded AS (
    SELECT
        * EXCLUDE (numbers, images), numbers[1] AS lsn, numbers[2] AS tx_id,
        times[3] AS source_time, times[4] AS captured_at, coalesce(times[3], log_time) AS committed_at,
        images[1] AS old_row, images[2] AS new_row
    FROM (
        SELECT
            *,
            list_transform(
                json_extract(envelope, [
                    '$.payload.source.lsn', '$.payload.source.txId', '$.payload.source.ts_ms', '$.payload.ts_ms'
                ]),
                lambda n: CASE WHEN json_type(n) LIKE '%BIGINT' THEN TRY_CAST(n AS BIGINT) END
            ) AS numbers,
            list_transform(
                numbers,
                lambda n: CASE WHEN n BETWEEN 0 AND 253402300799999 THEN make_timestamptz(n * 1000) END
            ) AS times,
            list_transform(
                json_extract(envelope, ['$.payload.before', '$.payload.after']),
                lambda image: CASE WHEN json_type(image) = 'OBJECT' THEN {
                    visit_id: image ->> '$.visit_id',
                    visit_time: CASE
                        WHEN json_type(image, '$.visit_time') LIKE '%BIGINT'
                            AND TRY_CAST(image ->> '$.visit_time' AS BIGINT) BETWEEN 0 AND 253402300799999999
                        THEN make_timestamptz((image ->> '$.visit_time')::BIGINT) END,
                    user_id: CASE WHEN json_type(image, '$.user_id') LIKE '%BIGINT'
                        THEN TRY_CAST(image ->> '$.user_id' AS BIGINT) END,
                    visited_page: image ->> '$.visited_page',
                    device_type: image ->> '$.device_type',
                    device_os: image ->> '$.device_os'
                } END
            ) AS images
        FROM envelopes
    )
),
change_records AS (
    SELECT *, subject.visit_id AS visit_id, subject.visit_time AS visit_time
    FROM (SELECT *, CASE op WHEN 'd' THEN old_row ELSE new_row END AS subject FROM decoded)
    WHERE op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL
        AND subject.visit_id IS NOT NULL AND subject.visit_time IS NOT NULL
),
changes AS (
    SELECT * FROM change_records
    QUALIFY row_number() OVER (PARTITION BY visit_id, visit_time, lsn ORDER BY log_partition, log_offset) = 1
),
-- Baseline rows and changes, each with the state that it leaves its row in.
timeline AS (
    SELECT *, CASE WHEN op <> 'd' THEN new_row END AS state FROM changes
    UNION ALL BY NAME
    SELECT
        visit_id, visit_time,
        struct_pack(visit_id, visit_time, user_id, visited_page, device_type, device_os) AS state
    FROM visit_baseline
),
latest AS (
    SELECT * FROM timeline
    QUALIFY row_number() OVER (PARTITION BY visit_id, visit_time ORDER BY lsn DESC NULLS LAST) = 1
),
live_rows AS (
    SELECT state.*, lsn AS last_lsn FROM latest WHERE state IS NOT NULL
),
-- Every row key's state at the end of every day on which anything was committed.
day_ends AS (
    SELECT day, visit_id, visit_time, state
    FROM (SELECT DISTINCT (committed_at AT TIME ZONE 'UTC')::DATE AS day FROM changes)
    JOIN timeline ON committed_at IS NULL OR (committed_at AT TIME ZONE 'UTC')::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, visit_id, visit_time ORDER BY lsn DESC NULLS LAST) = 1
)
