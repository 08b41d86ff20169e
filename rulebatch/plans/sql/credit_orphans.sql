-- Credits of an unknown customer or with a missing or unknown product code.
SELECT cc.nro_solic_credito, cc.nro_cliente, cc.cod_credito,
       CASE WHEN NOT EXISTS (SELECT 1 FROM cliente c WHERE c.nro_cliente = cc.nro_cliente) THEN 'unknown_customer'
            ELSE 'unknown_product' END AS motivo
FROM credito_cliente cc
WHERE NOT EXISTS (SELECT 1 FROM cliente c WHERE c.nro_cliente = cc.nro_cliente)
   OR NOT EXISTS (SELECT 1 FROM credito cr WHERE cr.cod_credito = cc.cod_credito)
