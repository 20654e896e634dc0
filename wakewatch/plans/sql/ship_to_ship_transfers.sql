with one as (select * from ais_positions where mmsi <> 0 and abs(lon) <= 180 and abs(lat) <= 90 qualify row_number() over (partition by mmsi, ts order by id) = 1),
p as (select mmsi, ts as ts0, lat as lat0, lon as lon0, lead(ts) over w as ts, lead(lat) over w as lat, lead(lon) over w as lon from one window w as (partition by mmsi order by ts)),
h as (select *, pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2) as h from p where ts - ts0 < 1200),
legs as (select *, unnest(range(ts0 // 600 * 600 + 600, ts, 600)) as t from h where 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) <= 80 * 1852e0 / 3600 * (ts - ts0)),
marks as (select mmsi, ts as t, lon, lat from one where ts % 600 = 0 union all
  select mmsi, t, lon0 + (t - ts0) / (ts - ts0) * (lon - lon0), lat0 + (t - ts0) / (ts - ts0) * (lat - lat0) from legs),
sea as (select * from marks where floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) not in
  (select floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) from port_points)),
pairs as (select a.mmsi as mmsi_a, b.mmsi as mmsi_b, a.t, a.lon, a.lat,
  pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) as h from sea a join sea b on a.t = b.t and a.mmsi < b.mmsi),
near as (select *, 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) as m from pairs where 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) <= 500),
breaks as (select *, case when t - lag(t) over w = 600 then 0 else 1 end as fresh from near window w as (partition by mmsi_a, mmsi_b order by t)),
series as (select *, sum(fresh) over (partition by mmsi_a, mmsi_b order by t) as n from breaks)
select mmsi_a, mmsi_b, min(t) as t_start, max(t) as t_end, count(*) as n_marks, avg(m) as mean_m, arg_min(lon, t) as lon, arg_min(lat, t) as lat
from series group by mmsi_a, mmsi_b, n having count(*) >= 3
