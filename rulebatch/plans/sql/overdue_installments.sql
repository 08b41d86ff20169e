-- Unpaid distinct installments due before 2025-07-01 00:00 with whole days overdue.
SELECT q.nro_solic_credito, q.nro_cuota, cc.nro_cliente, q.fecha_venc_cuota,
       CAST((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(q.fecha_venc_cuota)) // 86400000000 AS BIGINT) AS dias_mora,
       q.valor_cuota, q.saldo_por_pagar
FROM (SELECT DISTINCT * FROM cuota_credito_cliente) q
LEFT JOIN credito_cliente cc ON cc.nro_solic_credito = q.nro_solic_credito
WHERE q.fecha_pago_cuota IS NULL AND q.fecha_venc_cuota < TIMESTAMP '2025-07-01 00:00:00'
