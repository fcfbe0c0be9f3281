WITH factors (factor) AS (
    VALUES
        ('miles'), ('avg_speed_mph'), ('ambient_temp_f'), ('tread_depth_32nds'), ('tire_pressure_psi'),
        ('road_dry'), ('road_wet'), ('road_snow'), ('road_ice'), ('road_off_road')
),
tire_sets AS (
    SELECT
        avg(miles) AS miles,
        avg((avg_speed_mph * 100)::BIGINT) AS avg_speed_mph,
        avg((ambient_temp_f * 100)::BIGINT) AS ambient_temp_f,
        avg((tread_depth_32nds * 100)::BIGINT) AS tread_depth_32nds,
        avg((tire_pressure_psi * 100)::BIGINT) AS tire_pressure_psi,
        count(*) FILTER (road_condition = 'Dry') / count(*) AS road_dry,
        count(*) FILTER (road_condition = 'Wet') / count(*) AS road_wet,
        count(*) FILTER (road_condition = 'Snow') / count(*) AS road_snow,
        count(*) FILTER (road_condition = 'Ice') / count(*) AS road_ice,
        count(*) FILTER (road_condition = 'Off-road') / count(*) AS road_off_road,
        (
            SELECT count(*) FROM warranty_claims AS w
            WHERE w.customer_id = t.customer_id AND w.product_id = t.product_id
        ) AS claims
    FROM tire_telemetry AS t
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id
),
correlations AS (
    SELECT
        factor, count(x) AS pairs,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT claims) > 1 THEN corr(x, claims) END AS correlation
    FROM factors
    LEFT JOIN (UNPIVOT tire_sets ON COLUMNS(* EXCLUDE (claims)) INTO NAME factor VALUE x) USING (factor)
    GROUP BY factor
)
SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 6) DESC NULLS LAST, factor))::INT AS position
FROM correlations
