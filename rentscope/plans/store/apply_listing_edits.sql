-- Applies the edits one at a time, to a state that is null while the id does not exist.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY edited_at, edit_id) AS step
    FROM (SELECT DISTINCT * FROM listing_edits)
), stored AS (
    SELECT id, {bedrooms: bedrooms, bathrooms: bathrooms, amount: price.amount, frequency: price.frequency} AS state
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
), states AS (
    SELECT id, 0::BIGINT AS step, state FROM stored FULL JOIN (SELECT DISTINCT id FROM steps) USING (id)
    UNION ALL
    SELECT steps.id, steps.step,
           CASE
               WHEN op = 'delete' THEN NULL
               WHEN (op = 'insert' AND state IS NULL) OR (op = 'update' AND state IS NOT NULL) THEN {
                   bedrooms: coalesce(bedrooms, state.bedrooms), bathrooms: coalesce(bathrooms, state.bathrooms),
                   amount: coalesce(amount, state.amount), frequency: coalesce(frequency, state.frequency)
               }
               ELSE state
           END
    FROM states JOIN steps ON steps.id = states.id AND steps.step = states.step + 1
)
SELECT id, state.*
FROM (SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY id))
WHERE state IS NOT NULL
