with cur as (select sourcemmsi as mmsi, static_id, t, imonumber, callsign,
  nullif(regexp_replace(regexp_replace(shipname, '[@\s]+$', ''), '^\s+', ''), '') as shipname,
  shiptype, draught, destination
  from (select *, row_number() over (partition by sourcemmsi order by t desc, static_id desc) as rk from ais_static) where rk = 1), vt as (select cur.mmsi, cur.shiptype, t.type_name, cur.draught from cur left join ship_type_codes t on t.type_code = cur.shiptype) select mmsi as sourcemmsi, type_name from vt
where (type_name = 'Cargo' or type_name like 'Cargo - %') and draught = 0
