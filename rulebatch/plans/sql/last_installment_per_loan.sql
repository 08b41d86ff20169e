-- The distinct installment row with the highest number of each credit.
WITH cuotas AS (SELECT DISTINCT * FROM cuota_credito_cliente)
SELECT c.* FROM cuotas c
JOIN (SELECT nro_solic_credito, max(nro_cuota) AS m FROM cuotas GROUP BY 1) x
  ON x.nro_solic_credito = c.nro_solic_credito AND x.m = c.nro_cuota
