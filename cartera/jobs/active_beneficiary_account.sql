-- Reference query (DuckDB SQL) for the job of the same name.
SELECT origen, id_venta, MIN(cuentaBeneficiario) AS cuentaBeneficiario
FROM stp_bitacora WHERE status = 1
GROUP BY origen, id_venta
