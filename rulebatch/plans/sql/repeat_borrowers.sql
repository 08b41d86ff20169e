-- Credits granted per borrower from 2024-01-01 00:00 through 2024-12-31 00:00.
SELECT nro_cliente, CAST(count(*) AS BIGINT) AS n_creditos, count(*) > 1 AS repetido
FROM credito_cliente
WHERE fecha_otorga_cred BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
GROUP BY nro_cliente
