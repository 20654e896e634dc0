with cur as (select sourcemmsi as mmsi, static_id, t, imonumber, callsign,
  nullif(regexp_replace(regexp_replace(shipname, '[@\s]+$', ''), '^\s+', ''), '') as shipname,
  shiptype, draught, destination
  from (select *, row_number() over (partition by sourcemmsi order by t desc, static_id desc) as rk from ais_static) where rk = 1), vt as (select cur.mmsi, cur.shiptype, t.type_name, cur.draught from cur left join ship_type_codes t on t.type_code = cur.shiptype), c as (select type_name, count(*) as n from vt group by 1)
select case when type_name in ('Cargo', 'Cargo - Hazard A (Major)', 'Cargo - Hazard B', 'Cargo - Hazard C (Minor)', 'Cargo - Hazard D (Recognizable)') then 'Cargo Ships'
            when type_name in ('Tanker', 'Tanker - Hazard A (Major)', 'Tanker - Hazard B', 'Tanker - Hazard C (Minor)', 'Tanker - Hazard D (Recognizable)') then 'Tanker Ships'
            else type_name end as type_group, sum(n)::bigint as n_vessels
from c group by 1
