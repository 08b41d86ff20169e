-- Loyalty points per customer of known type, as_of 2025-07-01 (credits of 2024).
WITH amounts AS (
  SELECT nro_cliente, sum(monto_solicitado) AS monto
  FROM credito_cliente
  WHERE fecha_otorga_cred BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY nro_cliente
), scored AS (
  SELECT c.*, t.nombre_tipo_cliente, CAST(coalesce(a.monto, 0) AS BIGINT) AS monto
  FROM cliente c
  JOIN tipo_cliente t ON t.cod_tipo_cliente = c.cod_tipo_cliente
  LEFT JOIN amounts a ON a.nro_cliente = c.nro_cliente
)
SELECT
  nro_cliente,
  CAST(numrun AS VARCHAR) || '-' || coalesce(dvrun, '') AS run_cliente,
  rtrim(coalesce(pnombre, '') || ' ' || coalesce(snombre, '') || ' ' || coalesce(appaterno, '')
        || ' ' || coalesce(apmaterno, ''), ' ') AS nombre_cliente,
  nombre_tipo_cliente AS tipo_cliente,
  monto AS monto_solic_creditos,
  CAST((monto // 100000) * (1200 + CASE
        WHEN upper(nombre_tipo_cliente) <> 'TRABAJADORES INDEPENDIENTES' THEN 0
        WHEN monto < 1000000 THEN 100
        WHEN monto <= 3000000 THEN 300
        ELSE 550 END) AS BIGINT) AS monto_pesos_todosuma
FROM scored
