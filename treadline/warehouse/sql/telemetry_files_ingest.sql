WITH split AS (
    SELECT line_id, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS f FROM telemetry_lines
),
checked AS (
    SELECT
        *,
        CASE
            WHEN f IS NULL OR len(f) <> 11 THEN 'malformed'
            WHEN f[1] = 'telemetry_id' THEN 'header'
            WHEN f[1] IS NULL THEN 'missing_key'
            WHEN f[4] IS DISTINCT FROM try_cast(f[4] AS TIMESTAMP)::VARCHAR OR length(f[4]) <> 19 THEN 'bad_value'
            WHEN f[5] IS NOT NULL AND NOT (regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INT) IS NOT NULL)
                THEN 'bad_value'
            WHEN list_bool_or([
                NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                    OR coalesce(abs(try_cast(x AS DECIMAL(18, 2))) >= 10000, true)
                FOR x IN [f[6], f[7], f[9], f[10]] IF x IS NOT NULL
            ]) THEN 'bad_value'
        END AS reason
    FROM split
),
judged AS (
    SELECT
        *,
        coalesce(reason, if(line_id = min(line_id) OVER (PARTITION BY reason, f[1]), 'accepted', 'duplicate'))
            AS outcome
    FROM checked
)
SELECT
    line_id, outcome, f[1] AS telemetry_id, f[2] AS customer_id, f[3] AS product_id,
    f[4]::TIMESTAMP AS reading_ts, f[5]::INT AS miles,
    f[6]::DECIMAL(6, 2) AS avg_speed_mph, f[7]::DECIMAL(6, 2) AS ambient_temp_f, f[8] AS road_condition,
    f[9]::DECIMAL(6, 2) AS tread_depth_32nds, f[10]::DECIMAL(6, 2) AS tire_pressure_psi, f[11] AS location
FROM judged WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT line_id, outcome FROM judged WHERE outcome <> 'accepted'
