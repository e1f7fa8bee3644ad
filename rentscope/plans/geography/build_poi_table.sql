WITH wanted (tag, poi_type, category) AS (
    VALUES ('shop', 'convenience', 'grocery'), ('shop', 'supermarket', 'grocery'), ('shop', 'greengrocer', 'grocery'),
           ('shop', 'grocery', 'grocery'), ('shop', 'clothes', 'restaurants'), ('shop', 'toys', 'shopping'),
           ('shop', 'shoes', 'shopping'), ('shop', 'gift', 'shopping'), ('shop', 'books', 'books'),
           ('amenity', 'restaurant', 'restaurants'), ('amenity', 'bar', 'restaurants'), ('amenity', 'cafe', 'coffee'),
           ('amenity', 'bank', 'banks'), ('amenity', 'park', 'parks'), ('amenity', 'school', 'schools'),
           ('amenity', 'library', 'books'), ('amenity', 'cinema', 'entertainment'),
           ('amenity', 'theatre', 'entertainment'), ('amenity', 'arts_center', NULL), ('leisure', 'park', 'parks')
), tagged AS (
    SELECT *, list_filter(
        [{tag: 'shop', text: shop}, {tag: 'amenity', text: amenity}, {tag: 'leisure', text: leisure}],
        lambda t: regexp_matches(t.text, '[^\s\pZ]')
    ) AS tags
    FROM map_features
    WHERE len(coords) > 0 AND len(coords) = len(list_filter(coords, lambda v: abs(v.lon) <= 180 AND abs(v.lat) <= 85))
), kept AS MATERIALIZED (
    SELECT row_number() OVER () AS poi_no, feature_id, region_file, poi_type, category, geom_type,
           coords[1].lon AS lon0, coords[1].lat AS lat0, asinh(tan(radians(lat0))) AS y0,
           if(geom_type = 'Polygon', list_append(coords, coords[1]), coords) AS path
    FROM tagged JOIN wanted ON len(tags) = 1 AND tags[1].tag = tag AND tags[1].text = poi_type
), segments AS (
    SELECT poi_no, radians(a.lon - lon0) AS x1, asinh(tan(radians(a.lat))) - y0 AS y1,
           radians(b.lon - lon0) AS x2, asinh(tan(radians(b.lat))) - y0 AS y2,
           x1 * y2 - x2 * y1 AS twice_area, sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) AS side
    FROM (SELECT poi_no, lon0, y0, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM kept)
), centres AS (
    SELECT poi_no, abs(sum(twice_area)) > 2e-12 * pow(sum(side), 2) AS has_area, sum(side) > 0 AS has_length,
           [sum((x1 + x2) * twice_area) / (3 * sum(twice_area)), sum((y1 + y2) * twice_area) / (3 * sum(twice_area))]
               AS by_area,
           [sum((x1 + x2) * side) / (2 * sum(side)), sum((y1 + y2) * side) / (2 * sum(side))] AS by_length
    FROM segments
    GROUP BY poi_no
), shifted AS (
    SELECT *, CASE WHEN geom_type = 'Polygon' AND has_area THEN by_area
                   WHEN geom_type IN ('Polygon', 'LineString') AND has_length THEN by_length END AS shift
    FROM kept LEFT JOIN centres USING (poi_no)
)
SELECT feature_id, region_file, poi_type, category,
       coalesce(lon0 + degrees(shift[1]), lon0) AS lon, coalesce(degrees(atan(sinh(y0 + shift[2]))), lat0) AS lat,
       radians(lon) AS lon_rad, radians(lat) AS lat_rad
FROM shifted
