select * from ais_positions where lon between -5.2e0 and -4.3e0 and lat between 48.2e0 and 48.6e0
