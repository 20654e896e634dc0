select coalesce(c.country, 'None') as country, count(*) as n_vessels
from (select distinct mmsi from ais_positions) v left join mid_countries c on c.mid = cast(floor(v.mmsi / 1000000) as integer)
group by 1
