select cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) as grid_id, count(*) as n_messages, count(distinct mmsi) as n_vessels, min(ts) as first_ts, max(ts) as last_ts
from ais_positions group by 1
