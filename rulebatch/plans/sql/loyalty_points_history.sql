-- Points per customer of known type for each reporting year 2020-2024.
WITH years AS (SELECT CAST(range AS INTEGER) AS anno FROM range(2020, 2025)),
amounts AS (
  SELECT cc.nro_cliente, y.anno, sum(cc.monto_solicitado) AS monto
  FROM credito_cliente cc
  JOIN years y ON cc.fecha_otorga_cred BETWEEN make_timestamp(y.anno, 1, 1, 0, 0, 0)
                                          AND make_timestamp(y.anno, 12, 31, 0, 0, 0)
  GROUP BY cc.nro_cliente, y.anno
), scored AS (
  SELECT c.nro_cliente, y.anno, t.nombre_tipo_cliente, CAST(coalesce(a.monto, 0) AS BIGINT) AS monto
  FROM cliente c
  JOIN tipo_cliente t ON t.cod_tipo_cliente = c.cod_tipo_cliente
  CROSS JOIN years y
  LEFT JOIN amounts a ON a.nro_cliente = c.nro_cliente AND a.anno = y.anno
)
SELECT nro_cliente, anno, monto AS monto_solic_creditos,
       CAST((monto // 100000) * (1200 + CASE WHEN upper(nombre_tipo_cliente) <> 'TRABAJADORES INDEPENDIENTES' THEN 0 WHEN monto < 1000000 THEN 100 WHEN monto <= 3000000 THEN 300 ELSE 550 END) AS BIGINT) AS monto_pesos_todosuma
FROM scored
