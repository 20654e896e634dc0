select cast(floor((9.713331e0 - abs(centroid_lon)) / 0.0054e0) + 1666 * floor((50.887634e0 - centroid_lat) / 0.00525e0) as integer) as grid_id, count(*) as n_sites from protected_sites group by 1
