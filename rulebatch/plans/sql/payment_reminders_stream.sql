WITH paid AS (SELECT ate_id, min(fecha_carga) AS known FROM pago_atencion WHERE fecha_pago IS NOT NULL GROUP BY ate_id),
due AS (
  SELECT a.ate_id, CAST(d.dias AS INTEGER) AS dias, a.fecha_atencion + d.dias * INTERVAL 24 HOUR AS fecha_aviso, a.pac_run, a.costo
  FROM atencion a, (VALUES (30), (60), (90)) d(dias)
)
SELECT due.* FROM due LEFT JOIN paid USING (ate_id)
WHERE fecha_aviso <= TIMESTAMP '2025-07-01' AND (known IS NULL OR known > fecha_aviso)
