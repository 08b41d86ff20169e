-- Deferral rate of each product for one to three deferred installments.
SELECT cr.cod_credito, cr.nombre_credito, CAST(n.cant_postergar AS INTEGER) AS cant_postergar,
       CAST(CASE WHEN upper(cr.nombre_credito) LIKE '%HIPOTEC%' THEN CASE WHEN n.cant_postergar = 1 THEN 0 ELSE 0.005 END
                 WHEN upper(cr.nombre_credito) LIKE '%CONSUMO%' THEN 0.01
                 WHEN upper(cr.nombre_credito) LIKE '%AUTOMO%' THEN 0.02 ELSE 0 END AS DECIMAL(6,4)) AS tasa
FROM credito cr CROSS JOIN (VALUES (1), (2), (3)) AS n(cant_postergar)
