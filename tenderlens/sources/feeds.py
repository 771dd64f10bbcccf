"""Scans of landed feed responses: deal pages, registry listings, rating details.

Landed responses are rows of ``(run_id, page, body, fetched_at)`` (listings add
``type_id``, details add ``stir``). Bodies are parsed with ``from_json`` into
``array<string>`` / ``map<string,string>`` so ragged records (absent keys,
JSON nulls, wrongly typed values) survive as text and are cast afterwards
with ``try_cast``. Every record carries its arrival order as a sortable
struct ``seq``; merges pick first and last values with ``min_by``/``max_by``
on it, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens import vocab
from tenderlens.functions.partitioning import spread


def _field(m: Column, key: str) -> Column:
    return m[F.lit(key)]


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def body_records(pages: DataFrame) -> DataFrame:
    """Split JSON-array bodies into elements: adds ``position`` (0-based),
    ``record`` (element text) and ``fields`` (the element as a string map,
    NULL when the element is not an object). Other bodies give no rows."""
    return (spread(pages)
            .select("*", F.posexplode(F.from_json("body", "array<string>")).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int"))
            .withColumn("fields", F.from_json("record", "map<string,string>")))


def scan_deal_feed(pages: DataFrame) -> DataFrame:
    """One row per object record of the deal pages, with its raw fields.

    Columns: run_id, page, position, fetched_at, seq, raw (record text),
    deal_id (NULL when absent or not numeric) and the text fields.
    """
    recs = body_records(pages).where(F.col("fields").isNotNull())
    m = F.col("fields")
    return recs.select(
        "run_id", "page", "position", "fetched_at",
        F.struct("fetched_at", "run_id", "page", "position").alias("seq"),
        F.col("record").alias("raw"),
        _field(m, "deal_id").alias("deal_id_text"),
        F.floor(_field(m, "deal_id").try_cast("decimal(38,6)")).try_cast("long").alias("deal_id"),
        _field(m, "total_count").alias("total_count"),
        _field(m, "deal_date").alias("deal_date_text"),
        _field(m, "category_name").alias("category_name"),
        _field(m, "customer_name").alias("customer_name_raw"),
        _field(m, "provider_inn").alias("provider_inn"),
        _field(m, "provider_name").alias("provider_name_raw"),
        _field(m, "start_cost").alias("start_cost_text"),
        _field(m, "deal_cost").alias("deal_cost_text"),
        _field(m, "participants_count").alias("participants_text"),
        F.map_keys(m).alias("field_names"),
    )


def scan_listing_feed(pages: DataFrame) -> DataFrame:
    """One row per company record of listing bodies ``{"data": {"data": [...]}}``.

    Text fields distinguish an absent key ('' as the registry reads it) from a
    JSON null (NULL). Columns: run_id, type_id, page, position, fetched_at,
    seq, inn, name, name_present, rating, sumbal, region.
    """
    inner = F.get_json_object("body", "$.data.data")
    recs = (spread(pages)
            .select("*", F.posexplode(F.from_json(inner, "array<string>")).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int"))
            .withColumn("fields", F.from_json("record", "map<string,string>"))
            .where(F.col("fields").isNotNull()))
    m = F.col("fields")

    def text(key: str) -> Column:
        return F.when(_has(m, key), _field(m, key)).otherwise(F.lit(""))

    return recs.select(
        "run_id", "type_id", "page", "position", "fetched_at",
        F.struct("fetched_at", "run_id", "type_id", "page", "position").alias("seq"),
        strip_ws(_field(m, "inn")).alias("inn"),
        text("name").alias("name"),
        text("rating").alias("rating"),
        _field(m, "sumbal").alias("sumbal"),
        text("viloyat_name").alias("region"),
    )


def _succeeded() -> Column:
    """``success`` is true and ``data`` is a non-empty object."""
    data = F.from_json(F.get_json_object("body", "$.data"), "map<string,string>")
    return F.coalesce((F.get_json_object("body", "$.success") == "true") & (F.size(data) > 0), F.lit(False))


def successful_details(docs: DataFrame) -> DataFrame:
    """Detail documents whose ``success`` is true and whose ``data`` is a
    non-empty object; adds ``data_json`` and ``ballar_json``."""
    return (spread(docs).where(_succeeded())
            .withColumn("data_json", F.get_json_object("body", "$.data"))
            .withColumn("ballar_json", F.get_json_object("body", "$.data.ballar")))


def failed_details(docs: DataFrame) -> DataFrame:
    """The complement of :func:`successful_details`: failed requests."""
    return docs.where(~_succeeded())


def flatten_rating_indicators(docs: DataFrame,
                              agency_categories=vocab.AGENCY_CATEGORIES,
                              default_category: str = vocab.DEFAULT_CATEGORY) -> DataFrame:
    """One row per indicator object of ``data.ballar.<agency>.data[]``.

    Nodes that are not objects, ``data`` values that are not lists and items
    that are not objects are skipped. The name is the first non-empty of
    nomi_ru, nomi_uz, nomi (else the item is skipped); the code is ``key``,
    else the name lower-cased, trimmed, spaces to '_', cut to 100 characters.
    Points that are not numbers become NULL; a number too large to store drops its item.
    """
    ok = successful_details(docs)
    agencies = ok.select(
        "run_id", "stir", "fetched_at",
        F.posexplode(F.from_json("ballar_json", "map<string,string>")).alias("agency_pos", "agency", "node"))
    node = F.from_json("node", "map<string,string>")
    items = (agencies.withColumn("_items", F.from_json(node[F.lit("data")], "array<string>"))
             .select("run_id", "stir", "fetched_at", "agency_pos", "agency",
                     F.posexplode("_items").alias("item_pos", "item"))
             .withColumn("m", F.from_json("item", "map<string,string>"))
             .where(F.col("m").isNotNull()))
    m = F.col("m")

    def nonempty(key: str) -> Column:
        v = _field(m, key)
        return F.when(v != "", v)

    name = F.coalesce(nonempty("nomi_ru"), nonempty("nomi_uz"), nonempty("nomi"))
    key = _field(m, "key")
    derived = F.substring(F.regexp_replace(strip_ws(F.lower(name)), " ", "_"), 1, 100)
    code = F.when(key.isNotNull() & (key != ""), key).otherwise(derived)
    cat_map = F.create_map(*[F.lit(x) for pair in agency_categories for x in pair])
    category = F.coalesce(cat_map[F.col("agency")], F.lit(default_category))
    raw_value = F.when(_has(m, "qiymat"), _field(m, "qiymat")).otherwise(F.lit(""))

    def too_large(key: str) -> Column:
        number = _field(m, key).try_cast("double")
        return F.coalesce(~F.isnan(number) & _field(m, key).try_cast("decimal(6,2)").isNull(), F.lit(False)) & number.isNotNull()

    return (items.where(name.isNotNull() & ~too_large("ball") & ~too_large("max_ball"))
            .select(
                F.col("stir").alias("company_stir"), "run_id", "fetched_at",
                F.to_date("fetched_at").alias("rating_date"),
                "agency", category.alias("category_code"),
                code.alias("criterion_code"), name.alias("name"),
                raw_value.alias("raw_value"),
                _field(m, "ball").try_cast("decimal(6,2)").alias("earned_points"),
                _field(m, "max_ball").try_cast("decimal(6,2)").alias("max_points"),
                _field(m, "masul_ru").alias("source_agency"),
                F.struct("fetched_at", "run_id", "agency_pos", "item_pos").alias("seq")))
