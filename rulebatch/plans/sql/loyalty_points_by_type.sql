-- Customers, customers with credit, amounts and points per customer type name (credits of 2024).
WITH amounts AS (
  SELECT nro_cliente, sum(monto_solicitado) AS monto
  FROM credito_cliente
  WHERE fecha_otorga_cred BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY nro_cliente
), scored AS (
  SELECT t.nombre_tipo_cliente, CAST(coalesce(a.monto, 0) AS BIGINT) AS monto
  FROM cliente c
  JOIN tipo_cliente t ON t.cod_tipo_cliente = c.cod_tipo_cliente
  LEFT JOIN amounts a ON a.nro_cliente = c.nro_cliente
)
SELECT nombre_tipo_cliente AS tipo_cliente,
       CAST(count(*) AS BIGINT) AS n_clientes,
       CAST(count(*) FILTER (WHERE monto > 0) AS BIGINT) AS n_con_credito,
       CAST(sum(monto) AS BIGINT) AS monto_total,
       CAST(sum((monto // 100000) * (1200 + CASE WHEN upper(nombre_tipo_cliente) <> 'TRABAJADORES INDEPENDIENTES' THEN 0 WHEN monto < 1000000 THEN 100 WHEN monto <= 3000000 THEN 300 ELSE 550 END)) AS BIGINT) AS puntos_total
FROM scored
GROUP BY nombre_tipo_cliente
