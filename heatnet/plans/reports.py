"""Reports on element lists posted from a failure answer.

Operators post the list of elements an answer shows (JSON, as the web form
sends it) together with an operation: 3 asks for the substation report (ERP
rows of every listed substation, totals and histograms), 2 for the list of
components to operate, anything else for a raw dump.  One join over all posted
items replaces a lookup per item; row numbers come from per-item counts and
offsets, so no single task has to order a whole report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatnet import registry as R
from heatnet.functions.text import html_unescape, text_after_last_dot
from heatnet.sources.layers import Tables

ITEMS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

# Report columns of the substation report, in output order, with the ERP column each shows.
SUBSTATION_COLUMNS = (
    ("numero_sottost", "sap_num_sst"),
    ("indirizzo", "sap_indirizzo"),
    ("coutenza", "sap_cout"),
    ("potenza_impegnata", "sap_pot"),
    ("volumetria", "sap_vol"),
    ("tipologia_utenza", "sap_cod_utz"),
    ("tipologia_fornitura", "sap_cod_forn"),
    ("tipo_cespite", "sap_cod_cesp"),
    ("sede_tecnica", "sap_id"),
)

# Component report groups in output order: type-name prefix, source layer.
COMPONENT_GROUPS = (
    ("valvola", "isolation_devices"),
    ("camera", "network_components"),
    ("pozzetto", "network_components"),
    ("stazione", "installations"),
    ("centrale", "installations"),
)


def _key(e: Column, k: str) -> Column:
    return F.try_element_at(e, F.lit(k))


def decoded_payloads(exports: DataFrame) -> DataFrame:
    """Exports with the payload decoded and parsed: adds ``elements`` (NULL when unreadable).

    The text is read as what an outer array holds, which has to be one array and
    nothing else.  A null in it is an element without any properties.
    """
    text = html_unescape(F.col("payload"))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(ITEMS), {"allowSingleQuotes": "false"})
    return exports.withColumn("elements", F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))))


def quarantined_payloads(exports: DataFrame) -> DataFrame:
    """Exports whose payload is not a JSON array of objects, with the reason."""
    d = decoded_payloads(exports)
    return d.where(F.col("elements").isNull()).select(
        "export_id", "req_id", "operation", "posted_at",
        F.when(F.col("payload").isNull(), "empty payload").otherwise("not a JSON array of objects").alias("reason"),
    )


def parse_items(exports: DataFrame) -> DataFrame:
    """One row per listed element: export_id, operation, ord, item_id, tipo, codice_sap, fid (+ element)."""
    d = decoded_payloads(exports).where(F.col("elements").isNotNull())
    e = d.select("export_id", "operation", F.posexplode("elements").alias("pos", "element"))
    tail = text_after_last_dot(_key(F.col("element"), "id"))
    fid = F.when(tail.rlike(r"^-?[0-9]+$"), tail.try_cast("long"))
    return e.select(
        "export_id",
        "operation",
        (F.col("pos") + 1).cast("int").alias("ord"),
        _key(F.col("element"), "id").alias("item_id"),
        _key(F.col("element"), "tipo").alias("tipo"),
        _key(F.col("element"), "codice_sap").alias("codice_sap"),
        fid.alias("fid"),
        "element",
    )


def parse_export_payload(exports: DataFrame) -> DataFrame:
    return parse_items(exports).drop("element")


def _item_order(items: DataFrame) -> DataFrame:
    """Position of each item in its export by item_id bytes, stable by posting order."""
    w = Window.partitionBy("export_id").orderBy("item_id", "ord")
    return items.withColumn("item_rank", F.row_number().over(w))


def _number_rows(rows: DataFrame, group: list[str], inner: list[Column]) -> DataFrame:
    """row_no per export: offset of the group (from per-group counts) + rank inside the group.

    Only the per-group counts are windowed over an export; the rows of one
    group are ranked within that group, so a large report is numbered by
    many tasks.
    """
    counts = rows.groupBy("export_id", *group).agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy("export_id").orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wc), F.lit(0))).drop("_n")
    wi = Window.partitionBy("export_id", *group).orderBy(*inner)
    ranked = rows.withColumn("_rk", F.row_number().over(wi))
    return ranked.join(offsets, ["export_id", *group]).withColumn(
        "row_no", (F.col("_off") + F.col("_rk")).cast("long")
    ).drop("_off", "_rk")


def substation_rows(exports: DataFrame, t: Tables) -> DataFrame:
    """ERP rows of each listed substation of operation-3 exports, numbered in report order."""
    items = _item_order(parse_items(exports).where(F.col("operation") == 3))
    erp = t.erp_service_records
    rows = items.select("export_id", "item_id", "item_rank", "codice_sap").join(
        erp, items["codice_sap"] == erp["sap_id"]
    ).drop("codice_sap")
    rows = rows.withColumn("level_last", F.col("sap_cod_ucr").isNull().cast("int"))
    tiebreak = [F.col(c).asc_nulls_first() for c in (
        "sap_num_sst", "sap_indirizzo", "sap_cout", "sap_pot", "sap_vol", "sap_cod_utz", "sap_cod_forn", "sap_cod_cesp", "sap_cod_ucr"
    )]
    rows = _number_rows(rows, ["item_rank"], [F.col("level_last"), *tiebreak])
    own = F.when(F.col("sap_cod_ucr").isNotNull(), F.concat(F.lit("LIV."), F.col("sap_cod_ucr")))
    wf = Window.partitionBy("export_id", "item_rank").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("own_level", own).withColumn("sensibilita", F.last("own_level", ignorenulls=True).over(wf))


def report_substations(exports: DataFrame, t: Tables) -> DataFrame:
    r = substation_rows(exports, t)
    return r.select(
        "export_id", "item_id", "row_no", F.substring("sap_id", 1, 5).alias("zona"),
        *[F.col(src).alias(dst) for dst, src in SUBSTATION_COLUMNS], "sensibilita",
    )


def fill_sensitivity(exports: DataFrame, t: Tables) -> DataFrame:
    return substation_rows(exports, t).select("export_id", "item_id", "row_no", "sensibilita")


def report_volume(exports: DataFrame, rows: DataFrame) -> DataFrame:
    """Per readable operation-3 export: listed substations and total heated volume of its ``rows`` (``substation_rows``)."""
    d = decoded_payloads(exports).where((F.col("operation") == 3) & F.col("elements").isNotNull())
    listed = d.select("export_id", F.size("elements").cast("long").alias("numero_sottostazioni"))
    vol = rows.groupBy("export_id").agg(F.sum(F.coalesce("sap_vol", F.lit(0.0))).alias("v"))
    return listed.join(vol, "export_id", "left").select(
        "export_id", "numero_sottostazioni", F.coalesce("v", F.lit(0.0)).alias("volumetria_totale")
    )


def report_histograms(rows: DataFrame) -> DataFrame:
    """Counts of ``substation_rows`` by user kind, supply kind and own sensitivity level."""
    keyed = rows.select(
        "export_id",
        F.explode(
            F.array(
                F.struct(F.lit("TIPOLOGIA").alias("section"), F.col("sap_cod_utz").alias("label")),
                F.struct(F.lit("UTILIZZO").alias("section"), F.col("sap_cod_forn").alias("label")),
                F.struct(F.lit("UTENZE SENSIBILI").alias("section"), F.col("own_level").alias("label")),
            )
        ).alias("k"),
    ).select("export_id", "k.section", "k.label").where(F.col("label").isNotNull())
    return keyed.groupBy("export_id", "section", "label").agg(F.count(F.lit(1)).alias("cnt"))


def _plain(number: Column) -> Column:
    """A number's shortest decimal text, without exponent or ``.0``."""
    digits = F.regexp_replace(number.cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return F.when(number == 0, "0").otherwise(digits)


def substation_report(exports: DataFrame, found: DataFrame) -> DataFrame:
    """The text of each substation report: export_id, line_no, line.

    ``found`` are the ``substation_rows``; store them first, as they are read three times.
    The substation rows come first, those with their own sensitivity level
    before the others of an item, then the totals and the three histograms.
    """
    names = [name for name, _ in SUBSTATION_COLUMNS]
    types = dict(found.dtypes)
    fields = [F.substring("sap_id", 1, 5)]
    fields += [_plain(F.col(c)) if types[c] in ("double", "float") else F.col(c).cast("string") for _, c in SUBSTATION_COLUMNS]
    own = F.coalesce("own_level", F.lit(""))
    rows = found.select(
        "export_id", "item_rank", "level_last", "own_level",
        F.concat_ws(";", *[F.coalesce(f, F.lit("")) for f in fields], F.lit("")).alias("fields"),
    )
    rows = _number_rows(rows, ["item_rank"], [F.col("level_last"), F.concat("fields", own)])
    above = Window.partitionBy("export_id", "item_rank").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    level = F.coalesce(F.last("own_level", ignorenulls=True).over(above), F.lit(""))
    body = rows.select("export_id", (F.col("row_no") + 1).alias("line_no"), F.concat("fields", level).alias("line"))

    sections = ("TIPOLOGIA", "UTILIZZO", "UTENZE SENSIBILI")
    counted = report_histograms(found).groupBy("export_id").pivot("section", list(sections)).agg(
        F.sort_array(F.collect_list(F.struct("label", "cnt")))
    )
    totals = report_volume(exports, found).join(counted, "export_id", "left")
    totals = totals.join(rows.groupBy("export_id").agg(F.count(F.lit(1)).alias("n_rows")), "export_id", "left")
    after = [
        F.array(
            F.lit(""), F.lit(""),
            F.concat(F.lit("NUMERO SOTTOSTAZIONI;"), F.col("numero_sottostazioni").cast("string")),
            F.concat(F.lit("VOLUMETRIA TOTALE;"), _plain(F.round("volumetria_totale", 2))),
        )
    ]
    for section in sections:
        lines = F.transform(F.col(section), lambda k: F.concat(k["label"].cast("string"), F.lit(";"), k["cnt"].cast("string")))
        after += [F.array(F.lit(""), F.lit(f"{section};;")), F.coalesce(lines, F.array().cast("array<string>"))]
    tail = totals.select("export_id", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.posexplode(F.concat(*after)).alias("pos", "line"))
    header = ";".join(["zona", *names, "sensibilita"]).upper()
    heads = totals.select("export_id", F.lit(1).cast("long").alias("line_no"), F.lit(header).alias("line"))
    return heads.unionByName(body).unionByName(tail.select("export_id", (F.col("n_rows") + F.col("pos") + 2).alias("line_no"), "line"))


REPORT_CLASSES_SQL = """
SELECT 'isolation_devices' AS layer, fid, 'fcl_h_isolation_device_' || CAST(id_tipologia AS VARCHAR) AS id_classe
FROM isolation_devices WHERE id_stato = 3
UNION ALL
SELECT 'network_components', fid, 'fcl_h_component_' || CAST(gtype_id AS VARCHAR)
FROM network_components WHERE id_stato = 3
UNION ALL
SELECT 'installations', fid, 'fcl_h_installation_' || CAST(gtype_id AS VARCHAR)
FROM installations WHERE id_stato = 3
"""


def report_classes(t: Tables) -> DataFrame:
    """Asset class code of every in-service device that a component report can list."""
    iso = t.isolation_devices.where(F.col("id_stato") == 3).select(
        F.lit("isolation_devices").alias("layer"), "fid",
        F.concat(F.lit(R.CLASS_PREFIX["isolation_devices"]), F.col("id_tipologia").cast("string")).alias("id_classe"),
    )
    comp = t.network_components.where(F.col("id_stato") == 3).select(
        F.lit("network_components").alias("layer"), "fid",
        F.concat(F.lit(R.CLASS_PREFIX["network_components"]), F.col("gtype_id").cast("string")).alias("id_classe"),
    )
    inst = t.installations.where(F.col("id_stato") == 3).select(
        F.lit("installations").alias("layer"), "fid",
        F.concat(F.lit(R.CLASS_PREFIX["installations"]), F.col("gtype_id").cast("string")).alias("id_classe"),
    )
    return iso.unionByName(comp).unionByName(inst)


def report_components(exports: DataFrame, t: Tables) -> DataFrame:
    """Components to operate for operation-2 exports, grouped by kind, each group by item id."""
    items = parse_items(exports).where(F.col("operation") == 2)
    group = None
    for i, (prefix, _) in enumerate(COMPONENT_GROUPS, start=1):
        cond = F.col("tipo").startswith(prefix)
        group = F.when(cond, i) if group is None else group.when(cond, i)
    items = items.withColumn("grp", group).where(F.col("grp").isNotNull())
    classes = report_classes(t)
    iso = t.isolation_devices.where(F.col("id_stato") == 3).select(
        "fid", F.col("codice_sap").alias("sap_id"), "codice_oggetto", F.lit("isolation_devices").alias("layer")
    )
    comp = t.network_components.where(F.col("id_stato") == 3).select(
        "fid", F.col("codice_sap").alias("sap_id"), F.lit("").alias("codice_oggetto"), F.lit("network_components").alias("layer")
    )
    inst = t.installations.where(F.col("id_stato") == 3).select(
        "fid", F.col("descrizione").alias("sap_id"), F.lit("").alias("codice_oggetto"), F.lit("installations").alias("layer")
    )
    assets = iso.unionByName(comp).unionByName(inst).join(classes, ["layer", "fid"])
    layer_of = F.create_map(*[x for i, (_, layer) in enumerate(COMPONENT_GROUPS, start=1) for x in (F.lit(i), F.lit(layer))])
    rows = items.withColumn("layer", layer_of[F.col("grp")]).join(assets, ["layer", "fid"])
    w = Window.partitionBy("export_id").orderBy("grp", "item_id", "ord")
    return rows.select(
        "export_id", F.row_number().over(w).cast("long").alias("row_no"), "id_classe", "sap_id",
        F.col("tipo").alias("descrizione"), "codice_oggetto",
    )


def export_raw(exports: DataFrame) -> DataFrame:
    """Raw dump lines of the other operations: a header of the first element's keys, then one line per element."""
    items = parse_items(exports).where(~F.coalesce(F.col("operation").isin(2, 3), F.lit(False)))
    first = items.where(F.col("ord") == 1).select("export_id", F.map_keys("element").alias("keys"))
    lines = items.join(first, "export_id")
    w = Window.partitionBy("export_id").orderBy("item_id", "ord")
    body = lines.select(
        "export_id",
        F.row_number().over(w).cast("long").alias("line_no"),
        F.array_join(F.transform("keys", lambda k: F.coalesce(F.try_element_at("element", k), F.lit(""))), ";").alias("line"),
    )
    header = first.select("export_id", F.lit(0).cast("long").alias("line_no"), F.array_join("keys", ";").alias("line"))
    return header.unionByName(body)
