-- Credits and amounts per product code and grant year, with the product name.
SELECT cc.cod_credito, CAST(year(cc.fecha_otorga_cred) AS INTEGER) AS anno, any_value(cr.nombre_credito) AS nombre_credito,
       CAST(count(*) AS BIGINT) AS n_creditos, CAST(sum(cc.monto_solicitado) AS BIGINT) AS monto_total,
       CAST(count(*) FILTER (WHERE cc.monto_solicitado IS NULL) AS BIGINT) AS n_sin_monto
FROM credito_cliente cc LEFT JOIN credito cr ON cr.cod_credito = cc.cod_credito
GROUP BY cc.cod_credito, 2
