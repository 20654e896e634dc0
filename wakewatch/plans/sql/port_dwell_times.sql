WITH cells AS (SELECT DISTINCT floor((9.713331 - abs(lon)) / 0.0054) + 1666 * floor((50.887634 - lat) / 0.00525) AS c FROM port_points),
r AS (SELECT id, mmsi, ts, floor((9.713331 - abs(lon)) / 0.0054) + 1666 * floor((50.887634 - lat) / 0.00525) AS c FROM ais_positions),
t AS (SELECT r.*, c IN (SELECT c FROM cells) AS port FROM r),
w AS (SELECT *, lag(port) OVER (PARTITION BY mmsi ORDER BY ts, id) AS was,
    first_value(CASE WHEN NOT port THEN {'id': id, 'ts': ts} END IGNORE NULLS) OVER (PARTITION BY mmsi ORDER BY ts, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS e FROM t)
SELECT id, mmsi, CAST(c AS INT) AS grid_id, ts AS arrival_ts, e.id AS departure_id, e.ts AS departure_ts, e.ts - ts AS dwell_s FROM w WHERE port AND NOT was
