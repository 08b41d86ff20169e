WITH cuota AS (SELECT DISTINCT * FROM cuota_credito_cliente),
ultima AS (
  SELECT nro_solic_credito, fecha_venc_cuota AS vence FROM cuota
  QUALIFY row_number() OVER (PARTITION BY nro_solic_credito ORDER BY nro_cuota DESC) = 1
),
esperada AS (
  SELECT nro_solic_credito, unnest(generate_series(1, max(nro_cuota))) AS nro_cuota FROM cuota GROUP BY 1
),
falla AS (
  SELECT nro_solic_credito, 'numeracion' AS falla FROM esperada ANTI JOIN cuota USING (nro_solic_credito, nro_cuota)
  UNION ALL SELECT nro_solic_credito, 'numeracion' FROM cuota WHERE nro_cuota < 1
  UNION ALL SELECT nro_solic_credito, 'fecha_final' FROM cuota JOIN ultima USING (nro_solic_credito)
            WHERE fecha_venc_cuota > vence
  UNION ALL SELECT nro_solic_credito, 'saldo' FROM cuota
            WHERE saldo_por_pagar <> valor_cuota - coalesce(monto_pagado, 0)
)
SELECT nro_solic_credito, falla, count(*) AS n_casos FROM falla GROUP BY ALL
UNION ALL
SELECT DISTINCT nro_solic_credito, 'sin_cuotas', 0 FROM credito_cliente ANTI JOIN cuota USING (nro_solic_credito)
