with p as (select mmsi, ts, lat, lon from ais_positions where speed >= 2.7 and speed < 50 and abs(lon) <= 180 and abs(lat) <= 90 and mmsi <> 0),
slots as (select *, unnest([ts // 30 - 1, ts // 30, ts // 30 + 1]) as slot from p),
near as (select a.mmsi as mmsi_a, b.mmsi as mmsi_b, greatest(a.ts, b.ts) as ts,
    pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) as h
  from p a join slots b on a.ts // 30 = b.slot and a.mmsi < b.mmsi and abs(a.ts - b.ts) <= 30),
close as (select *, 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) as m from near)
select mmsi_a, mmsi_b, cast(to_timestamp(ts) at time zone 'UTC' as date) as day, m as min_m, ts as closest_ts
from close where m < 500 qualify row_number() over (partition by mmsi_a, mmsi_b, day order by m, ts) = 1
