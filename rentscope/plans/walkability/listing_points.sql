-- Each id's first position, where it is usable.
SELECT id, record_id, longitude, latitude FROM {{first_listings}} WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
