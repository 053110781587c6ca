"""Landed API responses parsed into tables.

A landed payload is one row ``(payload_id, url, source_name, body, ...)``.
Bodies are parsed once into Spark's ``VARIANT`` type with ``try_parse_json``
and unnested with ``explode`` and typed ``try_variant_get`` lookups, all
JVM-side and without any action, so the same parsers also run over a stream.
A payload that cannot be used goes to a rejects table with a reason; a bad
entry inside a usable payload drops only that entry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import WS_CLASS, clean_str, parse_number, parse_whole
from statloom.session import new_run_dir
from statloom.sources.tables import rewritten

WB, IMF, WHO = "wb_api", "imf_api", "who_api"
OSM_PLACES, OSM_ADMIN = "osm_places", "osm_admin"
INDICATOR_SOURCES = (WB, IMF, WHO)
PLACE_SOURCES = (OSM_PLACES, OSM_ADMIN)
# Years kept from the paged indicator API.
WB_FIRST_YEAR, WB_LAST_YEAR = 2015, 2024

INDICATOR_COLUMNS = ["payload_id", "source", "indicator_code", "indicator_name",
                     "country_code", "country_name", "year", "value"]
REJECT_COLUMNS = ["payload_id", "source_name", "reason"]


def _get(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def _is_object(v: Column) -> Column:
    """Whether a variant is a JSON object; a shallow cast, unlike
    ``schema_of_variant``, which walks the whole value."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_blank(text: Column) -> Column:
    """Null or only white space; an anchored match stops at the first other
    character instead of copying a trimmed body."""
    return text.isNull() | text.rlike(f"^{WS_CLASS}*$")


def whole_json(body: Column) -> Column:
    """Whether nothing but one JSON value stands in the body.

    Parsers stop after the first value. As the only element of a list and as the
    only member of an object, the body must be followed by the closing bracket,
    and no text can close both.
    """
    return F.coalesce((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
                      & (F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))) == F.array(F.lit("v"))),
                      F.lit(False))


def parsed_json(body: Column) -> Column:
    """The body as a variant; null unless the whole of it is one JSON value.

    JSON allows an object to repeat a key; the last value counts. Spark refuses that
    unless the session says otherwise, so the active session is told to allow it.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.when(whole_json(body), F.try_parse_json(body))


def content_class(body: Column) -> Column:
    """empty, json, html, csv or unknown, judged on the whole body.

    CSV-like means at least two lines (a final line break does not start a
    new one) that all hold the same positive number of commas.
    """
    # The variant parser refuses repeated keys, which JSON allows.
    strict = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    is_json = whole_json(body) & (F.try_parse_json(body).isNotNull() | (F.size(strict) == 1))
    stripped = F.regexp_replace(body, r"^\s+", "")
    lines = F.split(F.regexp_replace(body, r"\r?\n$", ""), r"\r?\n")
    commas = F.transform(lines, lambda l: F.size(F.split(l, ",", -1)) - 1)
    csv_like = ((F.size(lines) >= 2) & (F.size(F.array_distinct(commas)) == 1)
                & (F.element_at(commas, 1) > 0))
    return (F.when(is_blank(body), "empty")
            .when(is_json, "json")
            .when(stripped.startswith("<") & F.lower(body).rlike(r"<(html|body)[\s>/]"), "html")
            .when(csv_like, "csv")
            .otherwise("unknown"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.select("payload_id", "source_name",
                           content_class(F.col("body")).alias("content_class"))


def _shape_ok(source: Column, v: Column) -> Column:
    """Whether a parsed body has the shape its source promises."""
    return (F.when(source == WB, _is_array(v) & _is_array(F.try_variant_get(v, "$[1]", "variant")))
            .when(source == IMF, _is_object(F.try_variant_get(v, "$.values", "variant")))
            .when(source == WHO, _is_array(F.try_variant_get(v, "$.value", "variant")))
            .when(source.isin(*PLACE_SOURCES),
                  _is_array(F.try_variant_get(v, "$.elements", "variant")))
            .otherwise(F.lit(False)))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be used, with the reason: empty body, not JSON, or
    a shape other than the one its source promises.

    The body is parsed once per payload. A parsed column referenced several
    times would be inlined into every reference (and into a filter pushed
    below the spread of bodies over tasks), so the shape checks run inside a
    lambda over the one parsed value, and the reason comes out of a generator,
    which a filter on it cannot move below.
    """
    body, source = F.col("body"), F.col("source_name")
    checked = F.transform(F.array(parsed_json(body)), lambda v: (
        F.when(v.isNull(), "not json").when(~_shape_ok(source, v), "unexpected shape")))[0]
    reason = F.when(is_blank(body), F.lit("empty body")).otherwise(checked)
    return (payloads.select("payload_id", "source_name", F.explode(F.array(reason)).alias("reason"))
            .where(F.col("reason").isNotNull()))


def _indicator_row(code: Column, name: Column, ccode: Column, cname: Column, year: Column,
                   value: Column) -> list[Column]:
    return [F.col("payload_id"), F.col("source_name").alias("source"), code.alias("indicator_code"),
            name.alias("indicator_name"), ccode.alias("country_code"),
            cname.alias("country_name"), year.alias("year"), value.alias("value")]


def _year(v: Column) -> Column:
    return parse_whole(v)


def _paged_rows(usable: DataFrame) -> DataFrame:
    e = usable.where(F.col("source_name") == WB).select(
        "payload_id", "source_name",
        F.explode(F.try_variant_get("_v", "$[1]", "array<variant>")).alias("e"))
    e = e.where(_is_object(F.col("e")))
    year = _year(_get(F.col("e"), "$.date"))
    return e.select(*_indicator_row(
        _get(F.col("e"), "$.indicator.id"), _get(F.col("e"), "$.indicator.value"),
        _get(F.col("e"), "$.country.id"), _get(F.col("e"), "$.country.value"),
        year, parse_number(_get(F.col("e"), "$.value")))).where(
        F.col("year").between(WB_FIRST_YEAR, WB_LAST_YEAR))


def _keyed_rows(usable: DataFrame) -> DataFrame:
    lvl1 = usable.where(F.col("source_name") == IMF).select(
        "payload_id", "source_name",
        F.explode(F.try_variant_get("_v", "$.values", "map<string,variant>")).alias("ind", "iv"))
    lvl2 = lvl1.select("payload_id", "source_name", "ind",
                       F.explode(F.try_variant_get("iv", "$", "map<string,variant>"))
                       .alias("cc", "cv"))
    lvl3 = lvl2.select("payload_id", "source_name", "ind", "cc",
                       F.explode(F.try_variant_get("cv", "$", "map<string,variant>"))
                       .alias("yr", "val"))
    none = F.lit(None).cast("string")
    return lvl3.select(*_indicator_row(F.col("ind"), none, F.col("cc"), none,
                                       _year(F.col("yr")),
                                       parse_number(_get(F.col("val"), "$"))))


def _odata_rows(usable: DataFrame) -> DataFrame:
    e = usable.where(F.col("source_name") == WHO).select(
        "payload_id", "source_name",
        F.explode(F.try_variant_get("_v", "$.value", "array<variant>")).alias("e"))
    e = e.where(_is_object(F.col("e")))
    code = _get(F.col("e"), "$.IndicatorCode")
    return e.select(*_indicator_row(
        code, code, _get(F.col("e"), "$.SpatialDim"), F.lit(None).cast("string"),
        _year(_get(F.col("e"), "$.TimeDim")), parse_number(_get(F.col("e"), "$.NumericValue"))))


def parse_indicator_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long indicator rows from the paged, keyed and OData API sources, and rejects.

    Paged bodies are ``[meta, entries]`` (only years 2015 to 2024 kept); keyed
    bodies ``{"values": {indicator: {country: {year: value}}}}``; OData bodies
    ``{"value": [...]}``. Years are whole-number texts or numbers, values
    numbers or numeric texts; anything else gives null.
    """
    # A payload of the wrong shape yields no rows by itself: the typed lookup
    # of its entries is null and exploding null emits nothing. Filtering on
    # the reject reason here would only make Catalyst parse each body again
    # inside the pushed-down filter.
    bodies = payloads.where(F.col("source_name").isin(*INDICATOR_SOURCES)).select(
        "payload_id", "source_name", parsed_json(F.col("body")).alias("_v"))
    rows = reduce(lambda a, b: a.unionByName(b),
                  [_paged_rows(bodies), _keyed_rows(bodies), _odata_rows(bodies)])
    return rows, payload_rejects(payloads.where(F.col("source_name").isin(*INDICATOR_SOURCES)))


PLACE_COLUMNS = ["payload_id", "osm_id", "name", "latitude", "longitude", "data_type", "source",
                 "place_type", "population", "admin_level", "wikidata"]


def parse_place_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settlements and administrative areas from map-service responses, and rejects.

    One row per element with tags; coordinates come from the element or,
    when absent, its ``center`` (0 is a real coordinate). Administrative
    responses keep only administrative boundaries. Rows need a name and
    valid coordinates.
    """
    usable = payloads.where(F.col("source_name").isin(*PLACE_SOURCES)).select(
        "payload_id", "source_name", parsed_json(F.col("body")).alias("_v"))
    e = usable.select("payload_id", "source_name",
                      F.explode(F.try_variant_get("_v", "$.elements", "array<variant>"))
                      .alias("e"))
    e = e.where(_is_object(F.col("e")) & _is_object(F.try_variant_get("e", "$.tags", "variant")))
    ev = F.col("e")
    admin_level = _get(ev, "$.tags.admin_level")
    rows = e.select(
        "payload_id", _get(ev, "$.id", "bigint").alias("osm_id"),
        clean_str(_get(ev, "$.tags.name")).alias("name"),
        F.coalesce(_get(ev, "$.lat", "double"), _get(ev, "$.center.lat", "double")).alias("latitude"),
        F.coalesce(_get(ev, "$.lon", "double"), _get(ev, "$.center.lon", "double"))
        .alias("longitude"),
        F.when(F.col("source_name") == OSM_PLACES, F.lit("place"))
        .otherwise(F.concat(F.lit("admin_"), admin_level)).alias("data_type"),
        F.col("source_name").alias("source"),
        _get(ev, "$.tags.place").alias("place_type"),
        parse_number(_get(ev, "$.tags.population")).alias("population"),
        admin_level.alias("admin_level"), _get(ev, "$.tags.wikidata").alias("wikidata"),
        _get(ev, "$.tags.boundary").alias("_boundary"))
    rows = rows.where((F.col("source") == OSM_PLACES) | (F.col("_boundary") == "administrative"))
    rows = rows.where(F.col("name").isNotNull() & F.col("latitude").between(-90.0, 90.0)
                      & F.col("longitude").between(-180.0, 180.0)).drop("_boundary")
    return rows, payload_rejects(payloads.where(F.col("source_name").isin(*PLACE_SOURCES)))


def flatten_json(payloads: DataFrame, id_col: str = "payload_id", body: str = "body",
                 keep=("source_name",)) -> DataFrame:
    """Flatten JSON bodies to one row per leaf: (id, row_index, column, value).

    ``column`` is the dotted path of the leaf, as a column name of a
    flattened table would be; a top-level list gives one ``row_index`` per
    element; inner lists stay whole as JSON text. This long form is the
    flattened table without a data-dependent schema: widen it for chosen
    columns with ``widen``. Bodies are parsed once; the members of every level
    of objects are then written and read back, however deep the objects go.
    """
    out = new_run_dir(payloads.sparkSession, "flattened")
    ids = [id_col, *[k for k in keep if k in payloads.columns], "row_index"]
    parsed = payloads.select(*ids[:-1], parsed_json(F.col(body)).alias("_v"))
    # A body that is not JSON gives one null node and so no leaf.
    level = parsed.select(*ids[:-1], F.posexplode(F.when(
        _is_array(F.col("_v")), F.try_variant_get("_v", "$", "array<variant>"))
        .otherwise(F.array(F.col("_v")))).alias("row_index", "node")).withColumn("column", F.lit(None).cast("string"))
    levels, is_object = [], True
    while is_object:
        path = f"{out}/level={len(levels)}"
        level = rewritten(level.withColumn("is_object", _is_object(F.col("node"))), path)
        levels.append(level.where("NOT is_object"))
        is_object = not level.where("is_object").isEmpty()
        level = level.where("is_object").select(*ids, "column", F.explode(
            F.try_variant_get("node", "$", "map<string,variant>")).alias("k", "node")).select(
            *ids, "node", F.concat_ws(".", "column", "k").alias("column"))
    node = F.col("node")
    text = F.when(_is_array(node), F.to_json(node)).otherwise(_get(node, "$"))
    return (reduce(DataFrame.unionByName, levels)
            .select(*ids, "column", F.schema_of_variant(node).alias("value_type"), text.alias("value"))
            .where(F.col("column").isNotNull() | F.col("value").isNotNull()))


def widen(flat: DataFrame, columns, id_cols=("payload_id", "row_index")) -> DataFrame:
    """Chosen dotted columns of ``flatten_json`` output as a wide table."""
    return flat.groupBy(*id_cols).agg(*[
        F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns])
