-- Every customer with composed national id, trimmed full name and type name.
SELECT c.nro_cliente,
       CAST(c.numrun AS VARCHAR) || '-' || coalesce(c.dvrun, '') AS run_cliente,
       rtrim(coalesce(c.pnombre, '') || ' ' || coalesce(c.snombre, '') || ' ' || coalesce(c.appaterno, '')
             || ' ' || coalesce(c.apmaterno, ''), ' ') AS nombre_cliente,
       t.nombre_tipo_cliente AS tipo_cliente
FROM cliente c
LEFT JOIN tipo_cliente t ON t.cod_tipo_cliente = c.cod_tipo_cliente
