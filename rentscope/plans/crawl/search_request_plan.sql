SELECT DISTINCT outcode, site_code, page_offset,
       'https://lettings.example/api/search?locationIdentifier=OUTCODE%5E' || site_code
           || '&numberOfPropertiesPerPage=24&radius=10.0&index=' || page_offset || '&channel=RENT' AS url
FROM outcodes, unnest([0, 25, 50, 75]) AS pages (page_offset)
