WITH cuotas AS (SELECT DISTINCT * FROM cuota_credito_cliente),
dates AS (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS t),
at_date AS (
  SELECT d.t, q.nro_solic_credito, min(q.fecha_venc_cuota) AS due, sum(q.valor_cuota) AS value
  FROM dates d JOIN cuotas q ON q.fecha_pago_cuota IS NULL OR q.fecha_pago_cuota >= d.t
  GROUP BY ALL
),
states AS (
  SELECT *, CASE WHEN due >= t THEN 'al_dia'
                 WHEN due > t - INTERVAL 31 DAY THEN 'hasta_30'
                 WHEN due > t - INTERVAL 61 DAY THEN 'hasta_60'
                 WHEN due > t - INTERVAL 91 DAY THEN 'hasta_90'
                 ELSE 'sobre_90' END AS state
  FROM at_date
)
SELECT CAST(a.t AS DATE) AS mes, a.state AS estado_inicial, coalesce(b.state, 'pagado') AS estado_final,
       CAST(count(*) AS BIGINT) AS n_creditos, CAST(sum(a.value) AS BIGINT) AS valor_abierto
FROM states a
JOIN credito_cliente c ON c.nro_solic_credito = a.nro_solic_credito AND c.fecha_otorga_cred < a.t
LEFT JOIN states b ON b.nro_solic_credito = a.nro_solic_credito AND b.t = a.t + INTERVAL 1 MONTH
WHERE a.t < TIMESTAMP '2025-07-01'
GROUP BY ALL
