with p as (select id, mmsi, ts, lat, lon, cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) as grid_id, coalesce(speed, 0e0) as speed,
  coalesce(course, 0e0) as course, coalesce(heading, 0) as heading from ais_positions),
q as (select p.*, lag(id) over w as a_id, lag(ts) over w as a_ts, lag(lat) over w as a_lat, lag(lon) over w as a_lon,
  lag(grid_id) over w as a_grid, lag(speed) over w as a_speed, lag(heading) over w as a_heading
  from p window w as (partition by mmsi order by ts, id)) select 'gap' as event_type, mmsi, a_grid as grid_id, a_lat as lat, a_lon as lon, a_ts as ts_start, ts as ts_end,
  a_id as id_start, id as id_end, 2 as n_points, cast(ts - a_ts as double) as measure from q where a_id is not null and (ts - a_ts >= 1200)
