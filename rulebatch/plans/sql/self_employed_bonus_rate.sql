-- Bonus points per 100,000 pesos for each customer of known type (credits of 2024).
WITH amounts AS (
  SELECT nro_cliente, sum(monto_solicitado) AS monto
  FROM credito_cliente
  WHERE fecha_otorga_cred BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY nro_cliente
)
SELECT c.nro_cliente, t.nombre_tipo_cliente AS tipo_cliente,
       CAST(coalesce(a.monto, 0) AS BIGINT) AS monto,
       CAST(CASE WHEN upper(t.nombre_tipo_cliente) <> 'TRABAJADORES INDEPENDIENTES' THEN 0
                 WHEN coalesce(a.monto, 0) < 1000000 THEN 100
                 WHEN coalesce(a.monto, 0) <= 3000000 THEN 300
                 ELSE 550 END AS BIGINT) AS extra
FROM cliente c
JOIN tipo_cliente t ON t.cod_tipo_cliente = c.cod_tipo_cliente
LEFT JOIN amounts a ON a.nro_cliente = c.nro_cliente
