WITH RECURSIVE cells AS MATERIALIZED (
    SELECT cell_x, cell_y, requests FROM {{map_grid_density}} WHERE cell_feet = 2000
),
dense AS MATERIALIZED (
    FROM cells
    WHERE requests >= 2 * (SELECT list_sort(list(requests))[(count(*) + 1) // 2] FROM cells)
),
reach (cell_x, cell_y, x, y) AS (
    SELECT cell_x, cell_y, cell_x, cell_y FROM dense
    UNION
    SELECT reach.cell_x, reach.cell_y, dense.cell_x, dense.cell_y
    FROM reach JOIN dense ON abs(dense.cell_x - x) <= 1 AND abs(dense.cell_y - y) <= 1
),
regions AS (SELECT cell_x, cell_y, min([x, y]) AS region FROM reach GROUP BY ALL)
SELECT
    cell_x, cell_y, requests, region[1] AS region_x, region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(requests) OVER (PARTITION BY region)::BIGINT AS region_requests
FROM dense JOIN regions USING (cell_x, cell_y)
