with usable as (select * from ais_positions where mmsi between 100000000 and 999999999 and abs(lon) <= 180 and abs(lat) <= 90
  qualify row_number() over (partition by mmsi, status, turn, speed, course, heading, lon, lat, ts order by id) = 1),
p as (select *, lag(ts) over w as ts0, lag(lat) over w as lat0, lag(lon) over w as lon0, lead(ts) over w as ts1, lead(lat) over w as lat1, lead(lon) over w as lon1
  from usable window w as (partition by mmsi order by ts, id)),
h as (select *, pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2) as h0,
  pow(sin(radians(lat1 - lat) / 2), 2) + cos(radians(lat)) * cos(radians(lat1)) * pow(sin(radians(lon1 - lon) / 2), 2) as h1 from p)
select id, mmsi, status, nullif(turn, -128) as turn, nullif(speed, 102.3) as speed, nullif(course, 360) as course, nullif(heading, 511) as heading, lon, lat, ts
from h where not coalesce(2 * 6371000e0 * atan2(sqrt(h0), sqrt(1 - h0)) > 80 * 1852e0 / 3600 * (ts - ts0)
  and 2 * 6371000e0 * atan2(sqrt(h1), sqrt(1 - h1)) > 80 * 1852e0 / 3600 * (ts1 - ts), false)
