select count(*) filter (where speed = 0) as n from ais_positions
