WITH RECURSIVE cuotas AS (SELECT DISTINCT * FROM cuota_credito_cliente),
dates AS (SELECT unnest(generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS t),
at_date AS (
  SELECT d.t, q.nro_solic_credito, min(q.fecha_venc_cuota) AS due, sum(q.valor_cuota) AS value
  FROM dates d JOIN cuotas q ON q.fecha_pago_cuota IS NULL OR q.fecha_pago_cuota >= d.t
  GROUP BY ALL
),
states AS (
  SELECT a.*, CASE WHEN due >= t THEN 'al_dia'
                   WHEN due > t - INTERVAL 31 DAY THEN 'hasta_30'
                   WHEN due > t - INTERVAL 61 DAY THEN 'hasta_60'
                   WHEN due > t - INTERVAL 91 DAY THEN 'hasta_90'
                   ELSE 'sobre_90' END AS state
  FROM at_date a JOIN credito_cliente c ON c.nro_solic_credito = a.nro_solic_credito AND c.fecha_otorga_cred < a.t
),
moves AS (
  SELECT a.state AS origin, coalesce(b.state, 'pagado') AS target, count(*) AS n
  FROM states a LEFT JOIN states b ON b.nro_solic_credito = a.nro_solic_credito AND b.t = a.t + INTERVAL 1 MONTH
  WHERE a.t < TIMESTAMP '2025-07-01' AND a.state <> 'sobre_90'
  GROUP BY ALL
),
steps AS (SELECT origin, target, n / sum(n) OVER (PARTITION BY origin) AS p FROM moves),
-- chance of each start to be in a state after k months
walk AS (
  SELECT DISTINCT state AS origin, state, 0 AS k, 1.0::DOUBLE AS p FROM states WHERE t = TIMESTAMP '2025-07-01'
  UNION ALL
  SELECT origin, state, k, sum(p) FROM (
    SELECT w.origin, coalesce(s.target, w.state) AS state, w.k + 1 AS k, w.p * coalesce(s.p, 1) AS p
    FROM walk w LEFT JOIN steps s ON s.origin = w.state WHERE w.k < 12
  ) GROUP BY ALL
)
SELECT s.nro_solic_credito, s.state AS estado, CAST(s.value AS BIGINT) AS valor_abierto,
       coalesce(w.p, 0) AS probabilidad, s.value * coalesce(w.p, 0) AS provision
FROM states s LEFT JOIN walk w ON w.origin = s.state AND w.state = 'sobre_90' AND w.k = 12
WHERE s.t = TIMESTAMP '2025-07-01'
