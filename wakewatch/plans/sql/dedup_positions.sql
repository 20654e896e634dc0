select min(id) as id, mmsi, status, turn, speed, course, heading, lon, lat, ts, count(*) as n_copies
from ais_positions group by mmsi, status, turn, speed, course, heading, lon, lat, ts
