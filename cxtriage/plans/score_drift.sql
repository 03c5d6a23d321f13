-- Reference SQL (DuckDB) for score drift, over the tables registered as views.
WITH s AS (
  SELECT model_version, probs, floor((epoch(scored_at) - epoch(TIMESTAMP '2025-01-01')) / 604800)::INTEGER AS week
  FROM score_vectors
  WHERE probs IS NOT NULL AND error IS NULL
), slots AS (
  SELECT model_version, week, unnest(probs)::DOUBLE AS v, unnest(range(len(probs))) AS slot FROM s WHERE week >= 0
), p AS (
  SELECT model_version, label AS disease, week, v
  FROM slots JOIN (SELECT DISTINCT model_version, slot, label FROM model_labels WHERE label <> '') USING (model_version, slot)
  WHERE v IS NOT NULL AND NOT isnan(v)
), base AS (
  SELECT model_version, disease, count(*) AS m, avg((v >= 0.65)::INTEGER) AS baseline_share FROM p WHERE week < 4 GROUP BY ALL
), weeks AS (
  SELECT model_version, disease, week, count(*) AS scores, avg((v >= 0.65)::INTEGER) AS found_share FROM p WHERE week >= 4 GROUP BY ALL
), both_sides AS (
  SELECT model_version, disease, week, v, 1 AS own, 0 AS old FROM p WHERE week >= 4
  UNION ALL
  SELECT model_version, disease, weeks.week, v, 0, 1 FROM p JOIN weeks USING (model_version, disease) WHERE p.week < 4
), upto AS (
  SELECT model_version, disease, week, sum(own) OVER w AS own, sum(old) OVER w AS old
  FROM both_sides WINDOW w AS (PARTITION BY model_version, disease, week ORDER BY v RANGE UNBOUNDED PRECEDING)
)
SELECT model_version, disease, DATE '2025-01-01' + 7 * week AS week_start, scores, found_share, baseline_share,
       max(abs(own / scores - old / m)) AS distance
FROM upto JOIN weeks USING (model_version, disease, week) LEFT JOIN base USING (model_version, disease)
GROUP BY ALL
