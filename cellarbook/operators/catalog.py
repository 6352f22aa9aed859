"""Flattening of the nested product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.tables_sql import with_tables

# The ten catalog attributes lifted to columns, in output order, with their nested paths.
FLAT_ATTRIBUTES = [
    ("product_category_name", "product_category.name"),
    ("region_name", "region.name"),
    ("country_name", "region.country.name"),
    ("sub_varietal_name", "sub_varietal.name"),
    ("brand_name", "brand.name"),
    ("abv", "attribute_json.abv"),
    ("bottle_ml", "attribute_json.bottle_ml"),
    ("year", "attribute_json.year"),
    ("age", "attribute_json.age"),
    ("grape_variety", "attribute_json.grape_variety"),
]
FLAT_SKU_COLUMNS = ["id", "code"] + [name for name, _ in FLAT_ATTRIBUTES]
PRODUCT_ATTRIBUTE_COLUMNS = [name for name, _ in FLAT_ATTRIBUTES]


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One wide row per catalog row; a null parent gives null leaves, nested ids are dropped.

    Names are copied exactly, so case, surrounding space and Unicode form still distinguish them.
    A single projection lets Parquet scans prune to the nested leaves that are used.
    """
    return catalog.select(
        "id", "code", *[F.col(path).alias(name) for name, path in FLAT_ATTRIBUTES]
    )


def unify_catalog(flat: DataFrame) -> DataFrame:
    """One record per product code, merged from all its listings.

    Every attribute comes from the listing with the least id that has it (then the least value), so a
    partial listing is completed by the others. ``listings`` counts distinct rows and ``conflicts`` names the
    attributes on which they disagree. All of it is one aggregation by code.
    """
    rows = flat.where(F.col("code").isNotNull()).distinct()
    merged, conflicts = [], []
    for name in PRODUCT_ATTRIBUTE_COLUMNS:
        value = F.col(name)
        # A struct with a null field sorts first, so a flag puts listings without an id last.
        choice = F.when(value.isNotNull(), F.struct(F.col("id").isNull().alias("no_id"), "id", value.alias("value")))
        merged.append(F.min(choice).getField("value").alias(name))
        conflicts.append(F.when(F.min(name) != F.max(name), F.lit(name)))
    disagreeing = F.array_sort(F.array_compact(F.array(*conflicts))).alias("conflicts")
    return rows.groupBy("code").agg(F.min("id").alias("id"), *merged, F.count(F.lit(1)).alias("listings"), disagreeing)


def _chosen(name: str) -> str:
    return f"first({name} ORDER BY id NULLS LAST, {name}) FILTER ({name} IS NOT NULL) AS {name}"


# DuckDB statement of the unified catalog, over the raw tables.
UNIFY_CATALOG_SQL = with_tables(f"""
SELECT code, min(id) AS id, {", ".join(_chosen(name) for name in PRODUCT_ATTRIBUTE_COLUMNS)}, count(*) AS listings,
       list_sort(list_filter([{", ".join(f"CASE WHEN count(DISTINCT {name}) > 1 THEN '{name}' END" for name in PRODUCT_ATTRIBUTE_COLUMNS)}],
                             lambda x: x IS NOT NULL)) AS conflicts
FROM (SELECT DISTINCT * FROM flat_skus WHERE code IS NOT NULL) GROUP BY code""")
