with s as (select sourcemmsi as mmsi, static_id, t,
  nullif(regexp_replace(regexp_replace(shipname, '[@\s]+$', ''), '^\s+', ''), '') as shipname,
  cast(shiptype as varchar) as shiptype,
  nullif(upper(regexp_replace(destination, '^\s+|\s+$', '', 'g')), '') as destination from ais_static),
l as (select *, lag(shipname) over w as p_name, lag(shiptype) over w as p_type, lag(destination) over w as p_dest,
      row_number() over w as rn from s window w as (partition by mmsi order by t, static_id))
select mmsi, static_id, t, 'shipname' as field, p_name as old_value, shipname as new_value from l where rn > 1 and shipname is distinct from p_name
union all select mmsi, static_id, t, 'shiptype', p_type, shiptype from l where rn > 1 and shiptype is distinct from p_type
union all select mmsi, static_id, t, 'destination', p_dest, destination from l where rn > 1 and destination is distinct from p_dest
