SELECT OBJECTID AS objectid, LocationID AS locationid, the_geom, zone, borough FROM zone_shapes
