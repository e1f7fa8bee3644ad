WITH versions AS (
    SELECT *, list_filter(inputs, lambda entry: entry.source_type = 'DATASET')[1] AS dataset
    FROM model_runs
    WHERE model_name IS NOT NULL AND model_version IS NOT NULL
), described AS (
    SELECT *, if(json_valid(dataset.dataset_source), dataset.dataset_source, NULL)::JSON AS source FROM versions
), located AS (
    SELECT *, CASE WHEN json_type(source, '$.uri') = 'VARCHAR' THEN source ->> '$.uri'
                   WHEN dataset IS NOT NULL THEN 'URI not found' END AS uri
    FROM described
)
SELECT run_id, model_name, model_version, uri,
       regexp_extract(uri, '^.*/', 0, 's')
           || replace(replace(split_part(uri, '/', -1), 'train.csv', 'test.csv'), 'val.csv', 'test.csv') AS test_uri,
       row_number() OVER (ORDER BY model_version DESC, run_id) = 1 AS is_latest,
       stage IS NOT DISTINCT FROM 'Staging'
           AND row_number() OVER (PARTITION BY model_name, stage ORDER BY model_version DESC, run_id) = 1 AS is_served
FROM located
