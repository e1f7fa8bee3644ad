-- A JSON string keeps its quotes when it is cast to text, so it never passes for a number.
SELECT response_id, hit_no::INTEGER AS hit_no, (hit ->> '$.id')::BIGINT AS id, hit ->> '$.outcode' AS outcode,
       try_cast((hit -> '$.bedrooms')::VARCHAR AS INTEGER) AS bedrooms,
       try_cast((hit -> '$.bathrooms')::VARCHAR AS INTEGER) AS bathrooms,
       try_cast((hit -> '$.price.amount')::VARCHAR AS DOUBLE) AS amount,
       hit ->> '$.price.frequency' AS frequency,
       try_cast((hit -> '$.location.latitude')::VARCHAR AS DOUBLE) AS latitude,
       try_cast((hit -> '$.location.longitude')::VARCHAR AS DOUBLE) AS longitude,
       hit ->> '$.listingUpdate.listingUpdateReason' AS update_reason,
       hit ->> '$.firstVisibleDate' AS first_visible_date
FROM (SELECT response_id, generate_subscripts(hits, 1) - 1 AS hit_no, unnest(hits) AS hit FROM {{search_results}})
WHERE json_type(hit, '$.id') IN ('BIGINT', 'UBIGINT')
