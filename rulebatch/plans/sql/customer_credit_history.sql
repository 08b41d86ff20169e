-- Credit history per customer number present in the credits, unknown customers included.
SELECT nro_cliente, CAST(count(*) AS BIGINT) AS n_creditos, CAST(sum(monto_solicitado) AS BIGINT) AS monto_total,
       min(fecha_otorga_cred) AS primera, max(fecha_otorga_cred) AS ultima,
       CAST(count(DISTINCT cod_credito) AS BIGINT) AS n_productos
FROM credito_cliente GROUP BY nro_cliente
