"""The JSON Lines product catalog.

Lines are parsed into Spark's variant type and every field is taken only when its JSON type
matches the fixed schema: a number where text is expected (or text where a number is expected)
gives null for that field alone, and a line that is not one complete JSON object gives a row
that is null in every column. Unknown keys are ignored and key order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.sources.tables import read_sku_lines

CATALOG_SCHEMA = (
    "id int, code string, "
    "product_category struct<id:int,name:string>, "
    "region struct<id:int,name:string,country:struct<id:int,name:string>>, "
    "sub_varietal struct<id:int,name:string>, "
    "brand struct<id:int,name:string>, "
    "attribute_json struct<abv:double,bottle_ml:double,year:int,age:int,grape_variety:string>"
)

_NUMBER_TYPES = ("BIGINT", "DOUBLE")


def _kind(doc: Column, path: str) -> Column:
    """Variant type name of the value at ``path``, e.g. STRING, BIGINT, DECIMAL(3,1), OBJECT<...>."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _int_field(doc: Column, path: str) -> Column:
    # A JSON integer that fits 32 bits; text, fractions and out-of-range numbers give null.
    return F.when(_kind(doc, path) == "BIGINT", F.try_variant_get(doc, path, "int"))


def _double_field(doc: Column, path: str) -> Column:
    kind = _kind(doc, path)
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(doc, path, "double"))


def _string_field(doc: Column, path: str) -> Column:
    return F.when(_kind(doc, path) == "STRING", F.variant_get(doc, path, "string"))


def _object(doc: Column, path: str, fields: list[tuple[str, Column]]) -> Column:
    return F.when(
        _kind(doc, path).startswith("OBJECT"), F.struct(*[c.alias(n) for n, c in fields])
    )


def _id_name(doc: Column, path: str) -> Column:
    return _object(
        doc,
        path,
        [("id", _int_field(doc, f"{path}.id")), ("name", _string_field(doc, f"{path}.name"))],
    )


def _whole_object(doc: Column) -> Column:
    """The line parsed as a JSON object and is nothing but that object."""
    text = F.trim(F.col("line"), F.lit(" \t\r\n"))
    # The variant parser stops after the first complete value. As the only element of an array, the
    # line must be one value to its end.
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = array.isNotNull() & F.try_variant_get(array, "$[1]", "variant").isNull()
    return F.coalesce(
        text.startswith("{") & text.endswith("}") & alone & _kind(doc, "$").startswith("OBJECT"), F.lit(False)
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """One typed catalog row per input line, with the nested schema of :data:`CATALOG_SCHEMA`."""
    doc = F.col("_doc")
    whole_object = _whole_object(doc)
    row = F.struct(
        _int_field(doc, "$.id").alias("id"),
        _string_field(doc, "$.code").alias("code"),
        _id_name(doc, "$.product_category").alias("product_category"),
        _object(
            doc,
            "$.region",
            [
                ("id", _int_field(doc, "$.region.id")),
                ("name", _string_field(doc, "$.region.name")),
                ("country", _id_name(doc, "$.region.country")),
            ],
        ).alias("region"),
        _id_name(doc, "$.sub_varietal").alias("sub_varietal"),
        _id_name(doc, "$.brand").alias("brand"),
        _object(
            doc,
            "$.attribute_json",
            [
                ("abv", _double_field(doc, "$.attribute_json.abv")),
                ("bottle_ml", _double_field(doc, "$.attribute_json.bottle_ml")),
                ("year", _int_field(doc, "$.attribute_json.year")),
                ("age", _int_field(doc, "$.attribute_json.age")),
                ("grape_variety", _string_field(doc, "$.attribute_json.grape_variety")),
            ],
        ).alias("attribute_json"),
    )
    parsed = lines.select("line", F.try_parse_json("line").alias("_doc")).select(
        F.when(whole_object, row).alias("_row")
    )
    return parsed.select(
        *[F.col(f"_row.{name}").alias(name) for name in
          ["id", "code", "product_category", "region", "sub_varietal", "brand", "attribute_json"]]
    )


def _mistyped(doc: Column, path: str, expected: str) -> Column:
    """True when the value at ``path`` is present, not JSON null, and of the wrong JSON type."""
    kind = _kind(doc, path)
    if expected == "int":
        ok = kind == "BIGINT"
    elif expected == "double":
        ok = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    elif expected == "string":
        ok = kind == "STRING"
    else:
        ok = kind.startswith("OBJECT")
    return kind.isNotNull() & (kind != "VOID") & ~ok


# Schema leaves and their expected JSON kind, used to flag mistyped catalog lines.
_TYPED_PATHS = [
    ("$.id", "int"),
    ("$.product_category", "object"), ("$.product_category.id", "int"),
    ("$.product_category.name", "string"),
    ("$.region", "object"), ("$.region.id", "int"), ("$.region.name", "string"),
    ("$.region.country", "object"), ("$.region.country.id", "int"),
    ("$.region.country.name", "string"),
    ("$.sub_varietal", "object"), ("$.sub_varietal.id", "int"), ("$.sub_varietal.name", "string"),
    ("$.brand", "object"), ("$.brand.id", "int"), ("$.brand.name", "string"),
    ("$.attribute_json", "object"), ("$.attribute_json.abv", "double"),
    ("$.attribute_json.bottle_ml", "double"), ("$.attribute_json.year", "int"),
    ("$.attribute_json.age", "int"), ("$.attribute_json.grape_variety", "string"),
]


def catalog_line_checks(lines: DataFrame) -> DataFrame:
    """Each catalog line with its parsed code and defect flags.

    ``is_object``: the line is one complete JSON object. ``code``: the code as the catalog parse
    reads it. ``bad_type``: some schema field other than the code is present, not JSON null, and
    of the wrong JSON type (a field under a mistyped parent is not looked at).
    """
    doc = F.col("_doc")
    mistyped = F.lit(False)
    for path, expected in _TYPED_PATHS:
        mistyped = mistyped | F.coalesce(_mistyped(doc, path, expected), F.lit(False))
    whole = _whole_object(doc)
    return lines.select("line", F.try_parse_json("line").alias("_doc")).select(
        "line",
        whole.alias("is_object"),
        F.when(whole, _string_field(doc, "$.code")).alias("code"),
        (whole & mistyped).alias("bad_type"),
    )


def ingest_sku_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Read the catalog lines and parse them against the fixed nested schema."""
    return parse_catalog_lines(read_sku_lines(spark, base))
