select distinct mmsi from ais_positions where speed > 80
