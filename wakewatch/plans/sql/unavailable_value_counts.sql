select 'speed' as field, count(*) as n_rows, count(*) filter (where speed is null) as n_null, count(*) filter (where speed = 102.3e0) as n_unavailable from ais_positions
union all select 'course', count(*), count(*) filter (where course is null), count(*) filter (where course = 360) from ais_positions
union all select 'heading', count(*), count(*) filter (where heading is null), count(*) filter (where heading = 511) from ais_positions
union all select 'lon', count(*), count(*) filter (where lon is null), count(*) filter (where lon = 181) from ais_positions
union all select 'lat', count(*), count(*) filter (where lat is null), count(*) filter (where lat = 91) from ais_positions
union all select 'turn', count(*), count(*) filter (where turn is null), count(*) filter (where turn = -128) from ais_positions
