-- Every distinct installment row once.
SELECT DISTINCT * FROM cuota_credito_cliente
