-- Customers whose type code is missing or absent from the type table.
SELECT c.nro_cliente,
       CAST(c.numrun AS VARCHAR) || '-' || coalesce(c.dvrun, '') AS run_cliente,
       c.cod_tipo_cliente,
       CASE WHEN c.cod_tipo_cliente IS NULL THEN 'tipo_nulo' ELSE 'tipo_desconocido' END AS motivo
FROM cliente c
WHERE NOT EXISTS (SELECT 1 FROM tipo_cliente t WHERE t.cod_tipo_cliente = c.cod_tipo_cliente)
