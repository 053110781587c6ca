"""Star schema for BI tools: a sparse fact table and its time, geography and
indicator dimensions, plus slicing through them.

Dimensions hold distinct keys (years, areas, column names). Years and column
names are few and are numbered with one ordered window; areas grow with the
data and are numbered from the sizes of their subtrees, so no task holds them all.
Joins with dimensions are left to Spark's size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions.columns import col, first_match, is_numeric_type, norm_key
from statloom.session import new_run_dir
from statloom.sources.tables import rewritten

# Exact column names mapped to the fact table's key names.
KEY_ALIASES = {"annee": "year", "année": "year", "région": "region",
               "departement": "department", "département": "department"}
GEO_LEVELS = ("country", "region", "department", "commune")
GEO_PATH = ("country_code", "region", "department", "commune")
RECENT_FROM = 2020

# Indicator categories by name fragment, first match wins.
CATEGORY_RULES = [
    ("demography", ("population", "density", "growth_rate", "age")),
    ("economy", ("gdp", "economic", "income", "poverty")),
    ("education", ("education", "school", "enrollment", "literacy")),
    ("health", ("health", "mortality", "life_expectancy", "hospital")),
    ("infrastructure", ("infrastructure", "electricity", "water", "road")),
]
# Units by name fragment, first match wins.
UNIT_RULES = [("%", ("rate", "pct", "percentage")), ("per_capita", ("capita",)),
              ("index", ("index",))]
KEY_INDICATORS = ("population_growth_rate", "gdp_per_capita", "gdp_growth_rate",
                  "net_enrollment_rate", "regional_development_index", "population_density")
# Themes of action lists, a shorter keyword list than the categories.
THEME_RULES = [
    ("demography", ("population", "demographic", "age")),
    ("economy", ("gdp", "economic", "income")),
    ("education", ("education", "school", "enrollment")),
    ("health", ("health", "mortality", "hospital")),
]


def fact_table(parts: dict[str, DataFrame], tag: str = "data_source") -> DataFrame:
    """Union tables by name into one sparse fact table tagged with their source.

    Names are lower-cased and French key names mapped to English ones; a
    column absent from a table is null there.
    """
    frames = []
    for name, df in parts.items():
        renamed = [KEY_ALIASES.get(c.lower(), c.lower()) for c in df.columns]
        frames.append(df.toDF(*renamed).select(F.lit(name).alias(tag), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def dim_time(fact: DataFrame, year: str = "year") -> DataFrame:
    """Distinct years with a 0-based id, a period and a decade."""
    years = fact.select(col(year).cast("int").alias("year")).where("year is not null").distinct()
    # Distinct years are few, so one ordered window over them is cheap.
    w = Window.orderBy("year")
    return years.select("year", (F.row_number().over(w) - 1).cast("int").alias("year_id"),
                        F.when(F.col("year") < RECENT_FROM, "historical").otherwise("recent")
                        .alias("period"),
                        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"))


def geo_paths(df: DataFrame, path: Sequence[str] = GEO_PATH) -> DataFrame:
    return df.select(*[norm_key(col(c)).alias(c) for c in path])


def dim_geography(panel: DataFrame, path: Sequence[str] = GEO_PATH) -> DataFrame:
    """Area nodes numbered depth-first from 1, children in name order.

    A node exists for each distinct path prefix whose parts are all present;
    the same name under different parents gives different nodes.
    """
    p = list(path)
    level = F.element_at(F.array(*[F.lit(x) for x in GEO_LEVELS[:len(p)]]), F.col("depth"))
    name = F.element_at(F.array(*[F.col(c) for c in p]), F.col("depth"))
    return geo_nodes_with_path(panel, p).select("geo_id", level.alias("level"), name.alias("name"),
                                                "parent_id")


def geo_nodes_with_path(panel: DataFrame, path: Sequence[str] = GEO_PATH) -> DataFrame:
    """``dim_geography`` with each node's full path, for joins and slicing.

    A node's id is its parent's plus one plus the nodes under its earlier siblings, so
    it is the sum of such steps from the top level down. All levels are numbered
    together, and only siblings are ever ordered together. The distinct areas are
    written, so that the panel is read once.
    """
    p = list(path)

    def prefixes(area: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(area)), lambda depth: F.slice(area, F.lit(1), depth))

    named = F.filter(prefixes(F.array(*p)), lambda area: F.forall(area, lambda name: name.isNotNull()))
    areas = rewritten(geo_paths(panel, p).select(F.explode(named).alias("area")).distinct(),
                      new_run_dir(panel.sparkSession, "areas"))
    within = areas.select("area", F.explode(prefixes(F.col("area"))).alias("above"))
    parent = F.slice("above", F.lit(1), F.size("above") - 1)
    siblings = Window.partitionBy(parent).orderBy("above").rowsBetween(Window.unboundedPreceding, -1)
    steps = within.groupBy("above").agg(F.count(F.lit(1)).alias("size")).select(
        "above", (1 + F.coalesce(F.sum("size").over(siblings), F.lit(0))).alias("step"))
    # Both sides grow with the areas, and Spark takes the unfolded one for as small as its file.
    nodes = within.join(steps.hint("merge"), "above").groupBy("area").agg(
        F.sum("step").alias("geo_id"), F.sum(F.when(F.col("above") != F.col("area"), F.col("step"))).alias("parent_id"))
    return nodes.select(*[F.get("area", F.lit(i)).alias(c) for i, c in enumerate(p)], F.size("area").alias("depth"),
                        "parent_id", "geo_id")


def indicator_rules(name):
    return (first_match(name, CATEGORY_RULES, "other"), first_match(name, UNIT_RULES, "number"))


def dim_indicators(fact: DataFrame) -> DataFrame:
    """One row per numeric column of the fact table, in column order."""
    names = numeric_columns(fact)
    base = fact.sparkSession.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "indicator_id int, indicator_name string")
    return indicator_attributes(base)


def indicator_attributes(base: DataFrame) -> DataFrame:
    name = F.col("indicator_name")
    category, unit = indicator_rules(name)
    return base.select("indicator_id", "indicator_name",
                       F.initcap(F.regexp_replace(name, "_", " ")).alias("indicator_label"),
                       category.alias("category"), unit.alias("unit"),
                       name.isin(list(KEY_INDICATORS)).alias("is_key_indicator"))


def indicator_theme(names: DataFrame, name_col: str = "indicator_name") -> DataFrame:
    """Theme of each indicator name, from the action-list keywords."""
    return names.select(col(name_col).alias("indicator_name"),
                        first_match(col(name_col), THEME_RULES, "other").alias("theme"))


def star_join(fact: DataFrame, dims: dict[str, DataFrame], first_year: int | None = None,
              last_year: int | None = None, geo_id: int | None = None,
              category: str | None = None, path: Sequence[str] = GEO_PATH) -> DataFrame:
    """Long fact rows linked to their dimensions, sliced by year, area and category.

    The time dimension is joined by year and the geography by the row's full
    normalised path (its deepest node). Only then does each row become one row
    per numeric measure with a value, and the indicator dimension joins by name.
    """
    p = list(path)
    measures = [c for c in numeric_columns(fact) if c != "year"]
    rows = fact.where(col("year").isNotNull())
    if first_year is not None:
        rows = rows.where(col("year") >= first_year)
    if last_year is not None:
        rows = rows.where(col("year") <= last_year)
    rows = rows.select("data_source", col("year").cast("int").alias("year"),
                       *[norm_key(col(c)).alias(c) for c in p],
                       *[col(m).cast("double").alias(m) for m in measures])
    geo = dims["geo_nodes"].where(F.col("depth") == len(p)).select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(p)], "geo_id")
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_g{i}") for i, c in enumerate(p)])
    ind = dims["indicators"].select("indicator_name", "indicator_id", "category")
    placed = rows.join(dims["time"].select("year", "year_id"), "year", "left").join(geo, cond, "left")
    if geo_id is not None:
        # Keep rows whose deepest node lies under the chosen node: compare the
        # node's path prefix with the row's path.
        node = dims["geo_nodes"].where(F.col("geo_id") == geo_id).select(
            *[F.col(c).alias(f"_n{i}") for i, c in enumerate(p)], "depth")
        under = reduce(lambda a, b: a & b, [
            F.col(f"_n{i}").isNull() | (F.col(c) == F.col(f"_n{i}")) for i, c in enumerate(p)])
        placed = placed.join(F.broadcast(node), under & F.col("geo_id").isNotNull(), "inner")
    out = (placed.unpivot(["data_source", "year_id", "geo_id"], measures, "indicator_name", "value")
           .where(F.col("value").isNotNull()).join(ind, "indicator_name"))
    if category is not None:
        out = out.where(F.col("category") == category)
    return out.select("data_source", "year_id", "geo_id", "indicator_id", "category", "value")


def fact_coverage(fact: DataFrame) -> DataFrame:
    """Rows, first and last year, and the number of numeric columns."""
    n = len(numeric_columns(fact))
    return fact.agg(F.count(F.lit(1)).alias("rows"), F.min("year").cast("int").alias("first_year"),
                    F.max("year").cast("int").alias("last_year")).withColumn(
        "numeric_columns", F.lit(n))
