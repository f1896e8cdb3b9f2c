"""Who is who: clients entered several times, and names that the shared maps don't list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.text import comparable_text, trim_white_space
from cartera.operators.components import linked_groups

PHONE_DIGITS = 10


def client_groups(cliente: DataFrame) -> DataFrame:
    """Every client entry with the person it belongs to, within a tenant or in several.

    Entries of one name are linked when they share a phone or an e-mail. The links run between
    phones and e-mails of a name, not between entries, so a person entered thousands of times
    makes no more of them. ``persona`` is the group's first entry.
    """
    present = lambda text: F.when(text != "", text)
    name = present(comparable_text(F.concat_ws(" ", "nombre", "apellido_p", "apellido_m")))
    digits = F.regexp_replace("telefono_celular", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    email = present(F.lower(trim_white_space("correo_electronico")))
    contact = lambda kind, value: F.when(name.isNotNull() & value.isNotNull(), F.struct(F.lit(kind).alias("tipo"), value.alias("valor"), name.alias("nombre")))
    entries = cliente.select("origen", "id_cliente", contact("correo", email).alias("correo"), contact("telefono", phone).alias("telefono"))

    groups = linked_groups(entries.where("correo IS NOT NULL AND telefono IS NOT NULL").select("correo", "telefono"))
    alone = F.struct(F.lit("cliente").alias("tipo"), F.col("id_cliente").cast("string").alias("valor"), F.col("origen").alias("nombre"))
    entries = entries.select("origen", "id_cliente", F.coalesce("correo", "telefono", alone).alias("nodo")).join(groups, "nodo", "left")
    entries = entries.select("origen", "id_cliente", F.coalesce("grupo", "nodo").alias("grupo"))
    people = entries.groupBy("grupo").agg(F.min(F.struct("origen", "id_cliente")).alias("primera"), F.count("*").alias("entradas"), F.size(F.collect_set("origen")).cast("long").alias("origenes"))
    return entries.join(people, "grupo").select("origen", "id_cliente", F.concat_ws(":", "primera.origen", "primera.id_cliente").alias("persona"), "entradas", "origenes")


def closest_names(names: DataFrame, listed: DataFrame, limit: int) -> DataFrame:
    """Each name with its closest listed names, ties included, at most ``limit`` edits away.

    ``names`` has a column ``nombre`` and ``listed`` a column ``sugerencia``. Names without one
    that close get NULLs. Case, accents and the amount of white space don't count.

    A listed name is cut into ``limit + 1`` pieces. As each edit spoils one piece at most, a name
    close enough holds one of them unchanged, at most ``limit`` characters from its place; only
    such names are compared.
    """
    cut = f"(i * largo) div {limit + 1}"
    piece_length = f"((i + 1) * largo) div {limit + 1} - {cut}"
    pieces = F.expr(f"explode(sequence(0, {limit}))").alias("i")
    listed = listed.where("sugerencia IS NOT NULL").distinct().select("sugerencia", comparable_text("sugerencia").alias("listado"))
    listed = listed.withColumn("largo", F.length("listado")).select("*", pieces)
    listed = listed.select("sugerencia", "listado", "largo", "i", F.expr(f"substring(listado, {cut} + 1, {piece_length})").alias("trozo"))

    names = names.where("nombre IS NOT NULL").distinct()
    texts = names.select("nombre", comparable_text("nombre").alias("buscado"))
    lengths = F.expr(f"explode(sequence(greatest(length(buscado) - {limit}, 0), length(buscado) + {limit}))").alias("largo")
    places = texts.select("*", lengths).select("*", pieces).select("*", F.expr(f"explode(sequence({cut} - {limit}, {cut} + {limit}))").alias("lugar"))
    places = places.where(f"lugar >= 0 AND lugar + {piece_length} <= length(buscado)")
    places = places.select("nombre", "buscado", "largo", "i", F.expr(f"substring(buscado, lugar + 1, {piece_length})").alias("trozo")).distinct()

    pairs = places.join(listed, ["largo", "i", "trozo"]).select("nombre", "sugerencia", "buscado", "listado").distinct()
    near = pairs.select("nombre", "sugerencia", F.levenshtein("buscado", "listado", limit).alias("distancia")).where("distancia >= 0")
    least = F.min("distancia").over(Window.partitionBy("nombre"))
    closest = near.withColumn("menor", least).where("distancia = menor").drop("menor")
    return names.join(closest, "nombre", "left")


def name_map_suggestions(advisors: DataFrame, nombres_vendedores: DataFrame, desarrollo: DataFrame, nombre_desarrollo: DataFrame, limit: int) -> DataFrame:
    """Suggestions for the advisors (column ``asesor``) and developments that the shared maps don't list."""
    maps = (
        ("nombres_vendedores", advisors.select(F.col("asesor").alias("nombre")), nombres_vendedores.select(F.col("vendedor").alias("sugerencia"))),
        ("nombre_desarrollo", desarrollo.select(F.col("nombre_desarrollo").alias("nombre")), nombre_desarrollo.select(F.col("id_nombre_desarrollo").alias("sugerencia"))),
    )
    found = []
    for label, names, listed in maps:
        unlisted = names.join(listed.withColumnRenamed("sugerencia", "nombre"), "nombre", "left_anti")
        found.append(closest_names(unlisted, listed, limit).select(F.lit(label).alias("mapa"), "nombre", "sugerencia", "distancia"))
    return found[0].union(found[1])
