with p as (select *, cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) as grid_id from ais_positions),
q as (select *, grid_id in (select cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) from port_points) as in_port from p),
r as (select *, row_number() over w as n, lag(in_port) over w as prev_in, lag(lat) over w as lat0, lag(lon) over w as lon0 from q window w as (partition by mmsi order by ts, id)),
calls as (select mmsi, n, lag(n) over (partition by mmsi order by n) as prev_n from r where in_port and prev_in = false),
spans as (select c.mmsi, c.n, max(r.n) as start_n from calls c join r on r.mmsi = c.mmsi and r.n < c.n and r.in_port where c.prev_n is not null group by all),
h as (select *, pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2) as h from r),
far as (select s.mmsi, s.n, s.start_n, sum(2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h))) as distance_m from spans s join h on h.mmsi = s.mmsi and h.n > s.start_n and h.n <= s.n group by all)
select f.mmsi, a.id as start_id, a.ts as start_ts, a.grid_id as from_grid_id, b.id as end_id, b.ts as end_ts, b.grid_id as to_grid_id, b.ts - a.ts as duration_s, distance_m,
  (select upper(trim(destination)) from ais_static s where s.sourcemmsi = f.mmsi and s.t <= b.ts and trim(destination) <> '' order by t desc, static_id desc limit 1) as destination
from far f join r a on a.mmsi = f.mmsi and a.n = f.start_n join r b on b.mmsi = f.mmsi and b.n = f.n
