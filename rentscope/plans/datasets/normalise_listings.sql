SELECT * EXCLUDE (outcode, summary, feature_list, extraction_timestamp) FROM {{flat_listings}}
