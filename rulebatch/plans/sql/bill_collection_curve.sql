WITH bills AS (
  SELECT a.esp_id, coalesce(p.fecha_pago <= TIMESTAMP '2025-07-01', false) AS paid,
         greatest(0, datediff('microsecond', a.fecha_atencion, CASE WHEN p.fecha_pago <= TIMESTAMP '2025-07-01' THEN p.fecha_pago
                                                                    ELSE TIMESTAMP '2025-07-01' END) // 86400000000) AS age
  FROM (SELECT DISTINCT * FROM pago_atencion) p JOIN atencion a USING (ate_id)
  WHERE a.fecha_atencion < TIMESTAMP '2025-07-01'
),
ages AS (SELECT esp_id, age, count(*) AS paid FROM bills WHERE paid GROUP BY ALL),
risks AS (
  SELECT g.esp_id, g.age, g.paid, count(*) AS open
  FROM ages g JOIN bills b ON b.esp_id = g.esp_id AND b.age >= g.age GROUP BY ALL
)
SELECT esp_id, CAST(age AS BIGINT) AS dias, CAST(open AS BIGINT) AS en_riesgo, CAST(paid AS BIGINT) AS pagadas,
       product(1 - paid / open) OVER (PARTITION BY esp_id ORDER BY age) AS proporcion_impaga
FROM risks
