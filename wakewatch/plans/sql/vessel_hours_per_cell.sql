with p as (select mmsi, ts, lat, lon, lag(ts) over w as ts0, lag(lat) over w as lat0, lag(lon) over w as lon0
  from ais_positions where abs(lon) <= 180 and abs(lat) <= 90 window w as (partition by mmsi order by ts, id)),
h as (select *, pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2) as h
  from p where ts - ts0 between 1 and 1199),
legs as (select row_number() over () as leg, strftime(to_timestamp(ts), '%Y-%m') as month, cast(ts - ts0 as double) as seconds,
  (9.713331e0 - abs(lon0)) / 0.0054e0 as ax, (50.887634e0 - lat0) / 0.00525e0 as ay,
  (9.713331e0 - abs(lon)) / 0.0054e0 as bx, (50.887634e0 - lat) / 0.00525e0 as by_
  from h where 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) <= 80 * 1852e0 / 3600 * (ts - ts0)),
cuts as (select leg, 0e0 as t from legs union all select leg, 1e0 from legs
  union all select leg, (k - ax) / (bx - ax) from (select leg, ax, bx, unnest(range(cast(ceil(least(ax, bx)) as bigint), cast(floor(greatest(ax, bx)) as bigint) + 1)) as k from legs where ax <> bx)
  union all select leg, (k - ay) / (by_ - ay) from (select leg, ay, by_, unnest(range(cast(ceil(least(ay, by_)) as bigint), cast(floor(greatest(ay, by_)) as bigint) + 1)) as k from legs where ay <> by_)),
pieces as (select leg, t as s, lead(t) over (partition by leg order by t) as e from cuts)
select month, cast(floor(ax + (s + e) / 2 * (bx - ax)) + 1666 * floor(ay + (s + e) / 2 * (by_ - ay)) as integer) as grid_id, sum((e - s) * seconds) / 3600 as hours
from pieces join legs using (leg) where e > s group by all
