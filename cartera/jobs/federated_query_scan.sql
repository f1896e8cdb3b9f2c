-- Reference query (DuckDB SQL) for the job of the same name; current_date stands for as_of.
SELECT origen, id_venta, id_usuario, id_cliente, id_unidad, status_venta, precio_venta, total_pagado, cantidad_enganche, saldo_total
FROM venta WHERE origen = 'bahia' AND status_venta IN (7, 8)
UNION ALL
SELECT origen, id_venta, id_usuario, id_cliente, id_unidad, status_venta, precio_venta, total_pagado, cantidad_enganche, saldo_total
FROM venta WHERE origen = 'cumbre' AND status_venta IN (7, 8)
UNION ALL
SELECT origen, id_venta, id_usuario, id_cliente, id_unidad, status_venta, precio_venta, total_pagado, cantidad_enganche, saldo_total
FROM venta WHERE origen = 'llano' AND status_venta IN (7, 8)
UNION ALL
SELECT origen, id_venta, id_usuario, id_cliente, id_unidad, status_venta, precio_venta, total_pagado, cantidad_enganche, saldo_total
FROM venta WHERE origen = 'ribera' AND status_venta IN (7, 8)
