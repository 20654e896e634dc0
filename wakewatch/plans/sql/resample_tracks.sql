with one as (select * from ais_positions where mmsi <> 0 and abs(lon) <= 180 and abs(lat) <= 90 qualify row_number() over (partition by mmsi, ts order by id) = 1),
p as (select mmsi, ts as ts0, lat as lat0, lon as lon0, lead(ts) over w as ts, lead(lat) over w as lat, lead(lon) over w as lon from one window w as (partition by mmsi order by ts)),
h as (select *, pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2) as h from p where ts - ts0 < 1200),
legs as (select *, unnest(range(ts0 // 600 * 600 + 600, ts, 600)) as t from h where 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) <= 80 * 1852e0 / 3600 * (ts - ts0))
select mmsi, ts as t, lon, lat from one where ts % 600 = 0
union all
select mmsi, t, lon0 + (t - ts0) / (ts - ts0) * (lon - lon0), lat0 + (t - ts0) / (ts - ts0) * (lat - lat0) from legs
