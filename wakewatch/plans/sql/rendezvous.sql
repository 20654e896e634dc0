with p as (select id, mmsi, ts, lat, lon, cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) as grid_id, coalesce(speed, 0e0) as speed,
  coalesce(course, 0e0) as course, coalesce(heading, 0) as heading from ais_positions),
r as (select *, row_number() over w as rn, (speed < 0.5e0) as isr, lag(mmsi) over w as prev_mmsi from p
      window w as (partition by grid_id order by ts, id)),
c as (select *, coalesce(lag(isr) over w, false) and coalesce((speed < 0.5e0 and mmsi <> prev_mmsi), false) as cand from r
      window w as (partition by grid_id order by ts, id)),
a as (select *, cand and (rn - coalesce(max(case when not cand then rn end) over (w rows between unbounded preceding and current row), 0) - 1) % 2 = 0 as acc
      from c window w as (partition by grid_id order by ts, id)),
s as (select *, 1 + greatest(coalesce(max(case when not isr then rn end) over (w rows between unbounded preceding and 1 preceding), 0),
                             coalesce(max(case when acc then rn end) over (w rows between unbounded preceding and 1 preceding), 0)) as start_rn
      from a window w as (partition by grid_id order by ts, id)),
m as (select e.grid_id as k, e.rn as end_rn, e.start_rn, e.id as id_end, e.ts as ts_end, e.mmsi as end_mmsi from s e where e.acc)
select 'rendezvous' as event_type, b.mmsi, b.grid_id, b.lat, b.lon, b.ts as ts_start, m.ts_end, b.id as id_start, m.id_end,
       cast(m.end_rn - m.start_rn + 1 as integer) as n_points,
       cast((m.ts_end - b.ts) as double) as measure, m.end_mmsi as other_mmsi
from m join r b on b.grid_id = m.k and b.rn = m.start_rn
