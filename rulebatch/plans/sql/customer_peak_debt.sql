WITH owed AS (
  SELECT c.nro_cliente, c.nro_solic_credito, c.fecha_otorga_cred AS since, q.fecha_pago_cuota AS until, q.valor_cuota AS value
  FROM (SELECT DISTINCT * FROM cuota_credito_cliente) q JOIN credito_cliente c USING (nro_solic_credito)
  WHERE q.fecha_pago_cuota IS NULL OR q.fecha_pago_cuota > c.fecha_otorga_cred
),
moments AS (SELECT nro_cliente, since AS t FROM owed UNION SELECT nro_cliente, until FROM owed WHERE until IS NOT NULL),
debts AS (
  SELECT m.nro_cliente, m.t, coalesce(sum(o.value), 0) AS debt, count(DISTINCT o.nro_solic_credito) AS loans
  FROM moments m LEFT JOIN owed o ON o.nro_cliente = m.nro_cliente AND o.since <= m.t AND (o.until IS NULL OR o.until > m.t)
  GROUP BY ALL
),
peaks AS (
  SELECT nro_cliente, t, debt, loans FROM debts WHERE loans > 0
  QUALIFY row_number() OVER (PARTITION BY nro_cliente ORDER BY debt DESC, t) = 1
)
SELECT p.nro_cliente, CAST(p.debt AS BIGINT) AS deuda_maxima, p.t AS desde,
       (SELECT min(d.t) FROM debts d WHERE d.nro_cliente = p.nro_cliente AND d.t > p.t AND d.debt < p.debt) AS hasta,
       CAST(p.loans AS BIGINT) AS n_creditos
FROM peaks p
