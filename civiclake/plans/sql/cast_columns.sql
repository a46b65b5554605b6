WITH typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(COLUMNS('^(unique_key|bbl|._coord.*)$'), ' *[+-]?\d+ *')
            THEN TRY_CAST(COLUMNS('^(unique_key|bbl|._coord.*)$') AS BIGINT)
        END AS "typed_\1",
        CASE WHEN isfinite(TRY_CAST(COLUMNS('^(.*itude)$') AS DOUBLE)) AND regexp_full_match(
                COLUMNS('^(.*itude)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(COLUMNS('^(.*itude)$') AS DOUBLE)
        END AS "typed_\1",
        CASE WHEN trim(COLUMNS('^(.*_date)$')) NOT LIKE '0000%' AND regexp_full_match(
                trim(COLUMNS('^(.*_date)$')),
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
            -- The cast ignores an offset, so it is subtracted afterwards.
            THEN TRY_CAST(trim(COLUMNS('^(.*_date)$')) AS TIMESTAMP) - coalesce(
                TRY_CAST(
                    ltrim(regexp_extract(COLUMNS('^(.*_date)$'), '[+-]\d\d:\d\d'), '+') AS INTERVAL
                ),
                INTERVAL 0 HOUR)
        END AS "typed_\1"
    FROM service_requests
),
replaced AS (
    SELECT * REPLACE (
        typed_unique_key AS unique_key,
        typed_created_date AS created_date,
        typed_closed_date AS closed_date,
        typed_due_date AS due_date,
        typed_resolution_action_updated_date AS resolution_action_updated_date,
        typed_bbl AS bbl,
        typed_x_coordinate_state_plane AS x_coordinate_state_plane,
        typed_y_coordinate_state_plane AS y_coordinate_state_plane,
        typed_latitude AS latitude,
        typed_longitude AS longitude
    )
    FROM typed
)
SELECT COLUMNS(lambda name: name NOT LIKE 'typed%') FROM replaced
