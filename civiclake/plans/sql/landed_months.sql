-- Each month with pages: how many, and the first multiple of 25 that has none.
SELECT
    month_start,
    len(offsets) AS stored_pages,
    list_filter(range(0, 25 * len(offsets) + 1, 25), lambda wanted: wanted NOT IN offsets)[1]
        AS resume_offset
FROM (SELECT month_start, list(page_offset) AS offsets FROM {{landed_pages}} GROUP BY ALL)
