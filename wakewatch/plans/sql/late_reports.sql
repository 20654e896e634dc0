select id, mmsi, ts, max_before, max_before - ts as lateness from (
  select id, mmsi, ts, max(ts) over (order by id rows between unbounded preceding and 1 preceding) as max_before from ais_positions)
where ts < max_before - 600
