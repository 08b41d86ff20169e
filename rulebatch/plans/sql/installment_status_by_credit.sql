-- Installment summary per credit over distinct rows.
SELECT nro_solic_credito, CAST(count(*) AS BIGINT) AS n_cuotas,
       CAST(count(fecha_pago_cuota) AS BIGINT) AS n_pagadas,
       CAST(coalesce(sum(saldo_por_pagar), 0) AS BIGINT) AS saldo_total,
       max(nro_cuota) AS max_cuota, max(fecha_venc_cuota) AS ultimo_venc
FROM (SELECT DISTINCT * FROM cuota_credito_cliente) GROUP BY nro_solic_credito
