WITH raw AS (
  SELECT 'tag' AS coluna, tag AS grafia, count(*) AS n FROM meter_readings
  WHERE tag IS NOT NULL AND trim(tag) <> '' GROUP BY tag
  UNION ALL
  SELECT 'unidade' AS coluna, unidade AS grafia, count(*) AS n FROM meter_readings
  WHERE unidade IS NOT NULL AND trim(unidade) <> '' GROUP BY unidade
),
c AS (
  SELECT coluna, lower(replace(trim(grafia), '³', '3')) AS canonica, grafia, n,
         count(*) OVER (PARTITION BY coluna, lower(replace(trim(grafia), '³', '3'))) AS spellings
  FROM raw
)
SELECT coluna, canonica, grafia, n FROM c WHERE spellings >= 2
