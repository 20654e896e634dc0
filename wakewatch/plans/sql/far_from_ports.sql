with p as (select *, cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) as grid_id from ais_positions)
select * from p where grid_id not in (select cast(floor((9.713331e0 - abs(lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - lat) / 0.00525e0) as integer) from port_points)
