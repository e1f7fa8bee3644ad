WITH points AS (SELECT * FROM {{listing_points}} ANTI JOIN walk_scores USING (id)),
distances AS (SELECT *, exchanged_m AS distance_m FROM {{poi_distances}})
SELECT id,
       sum(if(category = 'grocery', earned, 0)) AS grocery,
       sum(if(category = 'restaurants', earned, 0)) AS restaurants,
       sum(if(category = 'shopping', earned, 0)) AS shopping,
       sum(if(category = 'coffee', earned, 0)) AS coffee,
       sum(if(category = 'banks', earned, 0)) AS banks,
       sum(if(category = 'parks', earned, 0)) AS parks,
       sum(if(category = 'schools', earned, 0)) AS schools,
       sum(if(category = 'books', earned, 0)) AS books,
       sum(if(category = 'entertainment', earned, 0)) AS entertainment,
       6.67 * coalesce(sum(earned), 0) AS walk_score
FROM points LEFT JOIN {{category_sums}} USING (longitude, latitude)
GROUP BY id
