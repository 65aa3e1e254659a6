"""DuckDB reference query for the only deterministic ``learning`` job."""

from gramfold.queries.inputs_sql import INPUTS, TRIGRAM_COLUMNS

INTERPOLATION_WEIGHTS = f"""{INPUTS},
estimates AS MATERIALIZED (
    SELECT coalesce(length(xy::VARCHAR), 0)::INT AS bucket, coalesce(r / xy, 0) AS f3,
           coalesce(yz / y, 0) AS f2, coalesce(z / (SELECT sum(r) FROM all_counts), 0) AS f1,
           1 / (SELECT count(DISTINCT w3) + 1 FROM all_counts) AS f0
    FROM positions
    LEFT JOIN all_counts USING ({TRIGRAM_COLUMNS})
    LEFT JOIN (SELECT w1, w2, sum(r) AS xy FROM all_counts GROUP BY ALL) USING (w1, w2)
    LEFT JOIN (SELECT w2, w3, sum(r) AS yz FROM all_counts GROUP BY ALL) USING (w2, w3)
    LEFT JOIN (SELECT w2, sum(r) AS y FROM all_counts GROUP BY ALL) USING (w2)
    LEFT JOIN (SELECT w3, sum(r) AS z FROM all_counts GROUP BY ALL) USING (w3)),
fits AS (
    SELECT 0 AS step, bucket, count(*) AS n_positions, [0.25, 0.25, 0.25, 0.25]::DOUBLE[] AS w
    FROM estimates GROUP BY bucket
    UNION ALL
    SELECT step + 1, bucket, count(*),
           [avg(w[1] * f3 / mix), avg(w[2] * f2 / mix), avg(w[3] * f1 / mix), avg(w[4] * f0 / mix)]
    FROM (SELECT *, w[1] * f3 + w[2] * f2 + w[3] * f1 + w[4] * f0 AS mix
          FROM fits JOIN estimates USING (bucket) WHERE step < 20)
    GROUP BY step, bucket)
SELECT bucket, n_positions, w[1] AS weight3, w[2] AS weight2, w[3] AS weight1, w[4] AS weight0
FROM fits WHERE step = 20"""
