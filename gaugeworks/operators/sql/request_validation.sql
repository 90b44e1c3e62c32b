WITH p AS (
  SELECT request_id, groupBy, calcBy, tagList,
         CASE WHEN regexp_matches(range_from, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$')
              THEN TRY_CAST(regexp_extract(range_from, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1)
                            || ' ' || regexp_extract(range_from, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 2)
                            || coalesce(nullif(regexp_extract(range_from, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 4), ''), '-03:00')
                            AS TIMESTAMPTZ) END AS from_ts,
         CASE WHEN regexp_matches(range_to, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$')
              THEN TRY_CAST(regexp_extract(range_to, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1)
                            || ' ' || regexp_extract(range_to, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 2)
                            || coalesce(nullif(regexp_extract(range_to, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 4), ''), '-03:00')
                            AS TIMESTAMPTZ) END AS to_ts,
         list_sort(list_distinct(list_filter(
           list_transform(coalesce(tagList, []::VARCHAR[]), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
           lambda x: x IS NOT NULL AND x <> ''))) AS tags
  FROM history_requests
)
SELECT request_id, from_ts, to_ts, tags,
       CASE WHEN from_ts IS NULL OR to_ts IS NULL THEN 'bad_range_text'
            WHEN from_ts >= to_ts THEN 'empty_range'
            WHEN groupBy IS NULL OR groupBy NOT IN ('h', 'd', 'm') THEN 'bad_grain'
            WHEN calcBy IS NULL OR calcBy NOT IN ('val', 'avg') THEN 'bad_calc'
            WHEN len(tags) = 0 THEN 'no_tags' END AS reason
FROM p
