-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT v.origen, v.id_venta,
       u.nombre AS asesor_nombre, u.apellido_paterno AS asesor_apellido_paterno,
       c.nombre AS cliente_nombre, c.telefono_celular, c.correo_electronico,
       CASE v.status_venta WHEN 7 THEN 'Finalizado' WHEN 8 THEN 'Finalizado y Liquidado' END AS estatus
FROM venta v
LEFT JOIN usuario u ON u.origen = v.origen AND u.id_usuario = v.id_usuario
LEFT JOIN cliente c ON c.origen = v.origen AND c.id_cliente = v.id_cliente
WHERE v.status_venta IN (7, 8)
