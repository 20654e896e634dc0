with legs as (select mmsi, a_id as id_start, a_ts as ts_start, id as id_end, ts as ts_end,
  2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) as metres from (
  select *, pow(sin(radians(lat - a_lat) / 2), 2) + cos(radians(a_lat)) * cos(radians(lat)) * pow(sin(radians(lon - a_lon) / 2), 2) as h
  from (select id, mmsi, ts, lat, lon, lag(id) over w as a_id, lag(ts) over w as a_ts, lag(lat) over w as a_lat, lag(lon) over w as a_lon
        from ais_positions window w as (partition by mmsi order by ts, id))) where a_id is not null) select * from legs
