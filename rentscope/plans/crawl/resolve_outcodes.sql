WITH lookups AS (
    SELECT response_id, outcode, regexp_extract(url, 'locationIdentifier=OUTCODE%5E(.*)&insId', 1, 's') AS site_code
    FROM crawl_responses
    WHERE kind = 'lookup' AND status = 200 AND outcode IS NOT NULL
)
SELECT outcode, site_code, false AS is_new FROM outcodes
UNION
SELECT outcode, arg_min(site_code, response_id), true
FROM lookups ANTI JOIN outcodes USING (outcode)
WHERE site_code <> ''
GROUP BY outcode
