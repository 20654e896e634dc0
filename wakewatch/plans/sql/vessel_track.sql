select * from ais_positions where mmsi = 228999311
