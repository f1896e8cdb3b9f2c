-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT v.origen, v.id_venta, u.id_unidad, u.privada, u.numero_etapa, u.numero_unidad, u.modelo,
       u.referencia_banco, u.id_desarrollo, d.nombre_desarrollo
FROM venta v
LEFT JOIN unidades u ON u.origen = v.origen AND u.id_unidad = v.id_unidad
LEFT JOIN desarrollo d ON d.origen = u.origen AND d.id_desarrollo = u.id_desarrollo
WHERE v.status_venta IN (7, 8)
