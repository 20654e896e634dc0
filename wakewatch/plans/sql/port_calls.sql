with p as (select id, mmsi, ts, cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) as grid_id from ais_positions),
q as (select p.*, grid_id in (select cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) from port_points) as inport from p),
r as (select *, lag(inport) over w as prev_in, lag(ts) over w as prev_ts from q window w as (partition by mmsi order by ts, id))
select id, mmsi, ts, grid_id, prev_ts from r where inport and prev_in = false
