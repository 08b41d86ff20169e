-- Credit total and count per customer for grants from 2024-01-01 00:00 through 2024-12-31 00:00.
SELECT c.nro_cliente,
       CAST(coalesce(sum(cc.monto_solicitado), 0) AS BIGINT) AS monto,
       CAST(count(cc.nro_solic_credito) AS BIGINT) AS n_creditos
FROM cliente c
LEFT JOIN credito_cliente cc
  ON cc.nro_cliente = c.nro_cliente
 AND cc.fecha_otorga_cred BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
GROUP BY c.nro_cliente
