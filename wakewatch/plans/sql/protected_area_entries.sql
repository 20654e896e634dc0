with p as (select *, cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) as grid_id from ais_positions)
select 'protected_area' as event_type, mmsi, grid_id, lat, lon, ts as ts_start, ts as ts_end, id as id_start,
       id as id_end, 1 as n_points, cast(null as double) as measure
from p where grid_id in (select cast(floor((9.713331e0 - abs(centroid_lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - centroid_lat) / 0.00525e0) as integer) from protected_sites)
