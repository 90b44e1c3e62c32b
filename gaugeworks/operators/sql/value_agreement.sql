SELECT count(*) AS n_pairs, min(valorConv) AS x_min, max(valorConv) AS x_max,
       CAST(sum(CASE WHEN valorConv <> valorConvFormat THEN 1 ELSE 0 END) AS BIGINT) AS n_differ,
       max(abs(valorConvFormat - valorConv)) AS max_abs_diff
FROM meter_readings
WHERE valorConv IS NOT NULL AND valorConvFormat IS NOT NULL
