SELECT record_id, id, bedrooms, bathrooms, price, longitude, latitude, price_category, update_reason, first_visible,
       summary, feature_list, listing_text, walk_score
FROM {{cleaned_listings}} LEFT JOIN {{first_walk_scores}} USING (id)
