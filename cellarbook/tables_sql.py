"""DuckDB SQL that states what each derived table holds, used to check the Spark operators.

The statements read the raw tables as views named ``log_lines``, ``sku_lines``, ``price_quotes``
and ``opening_stock`` and compute each derived table from its written rules, row by row, without
the Spark plan's shortcuts. Each constant is a chain of CTEs; a query's check SQL appends its own
SELECT to :func:`with_tables`.
"""

from __future__ import annotations

TYPED_LOGS = r"""
typed_logs AS (
  SELECT source_file, line_no,
         CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(p[1], '%Y-%m-%d %H:%M:%S') END AS timestamp,
         nullif(p[2], '') AS message_type,
         nullif(p[3], '') AS trace_id,
         nullif(p[4], '') AS details,
         len(p) AS pieces, line
  FROM (SELECT source_file, line_no, line, string_split(line, ' | ') AS p FROM log_lines)
)"""

PARSED_ORDERS = r"""
parsed_orders AS (
  SELECT source_file, line_no, trace_id, timestamp, details,
         trim(tok[1]) AS transaction_type, trim(tok[2]) AS code, trim(tok[3]) AS units_text,
         try_cast(nullif(regexp_extract(trim(tok[3]), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS units
  FROM (SELECT *, string_split(details, ' ') AS tok FROM typed_logs WHERE message_type = 'ORDER')
)"""

CLEAN_LOGS = r"""
trace_order AS (
  SELECT DISTINCT trace_id, transaction_type, code, units FROM parsed_orders WHERE trace_id IS NOT NULL
),
clean_logs AS (
  SELECT DISTINCT trace_id, timestamp, message_type, details, transaction_type, code, units,
         CAST(timestamp AS DATE) AS date
  FROM (
    SELECT l.trace_id, max(l.timestamp) OVER (PARTITION BY l.trace_id) AS timestamp,
           l.message_type, l.details, o.transaction_type, o.code, o.units
    FROM typed_logs l JOIN trace_order o ON l.trace_id = o.trace_id
  )
)"""

CATALOG = r"""
catalog_doc AS (
  SELECT line, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS doc
  FROM (SELECT line, CASE WHEN json_valid(line) THEN line END AS doc FROM sku_lines)
),
catalog AS (
  SELECT
    CASE WHEN json_type(doc, '$.id') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(doc, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(doc, '$.code') = 'VARCHAR' THEN json_extract_string(doc, '$.code') END AS code,
    CASE WHEN json_type(doc, '$.product_category.name') = 'VARCHAR'
         THEN json_extract_string(doc, '$.product_category.name') END AS product_category_name,
    CASE WHEN json_type(doc, '$.region.name') = 'VARCHAR'
         THEN json_extract_string(doc, '$.region.name') END AS region_name,
    CASE WHEN json_type(doc, '$.region.country.name') = 'VARCHAR'
         THEN json_extract_string(doc, '$.region.country.name') END AS country_name,
    CASE WHEN json_type(doc, '$.sub_varietal.name') = 'VARCHAR'
         THEN json_extract_string(doc, '$.sub_varietal.name') END AS sub_varietal_name,
    CASE WHEN json_type(doc, '$.brand.name') = 'VARCHAR'
         THEN json_extract_string(doc, '$.brand.name') END AS brand_name,
    CASE WHEN json_type(doc, '$.attribute_json.abv') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try_cast(json_extract_string(doc, '$.attribute_json.abv') AS DOUBLE) END AS abv,
    CASE WHEN json_type(doc, '$.attribute_json.bottle_ml') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN try_cast(json_extract_string(doc, '$.attribute_json.bottle_ml') AS DOUBLE) END AS bottle_ml,
    CASE WHEN json_type(doc, '$.attribute_json.year') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(doc, '$.attribute_json.year') AS INTEGER) END AS year,
    CASE WHEN json_type(doc, '$.attribute_json.age') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(doc, '$.attribute_json.age') AS INTEGER) END AS age,
    CASE WHEN json_type(doc, '$.attribute_json.grape_variety') = 'VARCHAR'
         THEN json_extract_string(doc, '$.attribute_json.grape_variety') END AS grape_variety,
    line
  FROM catalog_doc
),
flat_skus AS (
  SELECT id, code, product_category_name, region_name, country_name, sub_varietal_name, brand_name,
         abv, bottle_ml, year, age, grape_variety
  FROM catalog
)"""

KEPT_QUOTES = r"""
usable_quotes AS (
  SELECT timestamp, quote_id, price_usd,
         regexp_extract(quote_id, '^([A-Z]+-[A-Z]+-[0-9]{3})-', 1) AS code,
         make_timestamp((timestamp - ((timestamp % 1000) + 1000) % 1000) // 1000) AS quote_time
  FROM price_quotes
  WHERE regexp_full_match(quote_id, '[A-Z]+-[A-Z]+-[0-9]{3}-[0-9]+') AND timestamp IS NOT NULL
),
kept_quotes AS (
  SELECT code, CAST(quote_time AS DATE) AS day, price_usd, quote_id, quote_time
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY code, CAST(quote_time AS DATE)
      ORDER BY timestamp DESC, quote_id DESC, price_usd DESC NULLS LAST) AS rn
    FROM usable_quotes
  ) WHERE rn = 1
),
quote_intervals AS (
  SELECT code, day AS valid_from,
         coalesce(CAST(lead(day) OVER (PARTITION BY code ORDER BY day) - 1 AS DATE), day) AS valid_to,
         price_usd, quote_id, quote_time
  FROM kept_quotes
),
daily_prices AS (
  SELECT code, CAST(unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS DATE) AS date,
         price_usd, quote_id, quote_time
  FROM quote_intervals
)"""

TRADE_FACT = r"""
trade_candidates AS (
  SELECT * FROM clean_logs
  WHERE details = 'COMPLETED' AND trace_id IS NOT NULL AND length(trace_id) <= 16
),
trade_fact AS (
  SELECT c.trace_id, c.code, c.transaction_type, c.units, s.product_category_name, s.region_name,
         s.country_name, s.sub_varietal_name, s.brand_name, s.abv, s.bottle_ml, s.year, s.age,
         s.grape_variety, p.price_usd, c.date
  FROM trade_candidates c
  JOIN flat_skus s ON c.code = s.code
  LEFT JOIN daily_prices p ON c.code = p.code AND c.date = p.date
  WHERE p.price_usd IS NOT NULL AND c.date IS NOT NULL
)"""

_INT_KINDS = "('UBIGINT', 'BIGINT')"
_NUMBER_KINDS = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _int(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN {_INT_KINDS} THEN try_cast(json_extract_string(doc, '{path}') AS INTEGER) END"


def _text(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN json_extract_string(doc, '{path}') END"


def _number(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN {_NUMBER_KINDS} THEN try_cast(json_extract_string(doc, '{path}') AS DOUBLE) END"


def _object(path: str, fields: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'OBJECT' THEN struct_pack({fields}) END"


def _id_name(path: str) -> str:
    return _object(path, f"id := {_int(path + '.id')}, name := {_text(path + '.name')}")


NESTED_CATALOG = f"""
nested_catalog AS (
  SELECT
    {_int('$.id')} AS id,
    {_text('$.code')} AS code,
    {_id_name('$.product_category')} AS product_category,
    {_object('$.region', f"id := {_int('$.region.id')}, name := {_text('$.region.name')}, country := {_id_name('$.region.country')}")} AS region,
    {_id_name('$.sub_varietal')} AS sub_varietal,
    {_id_name('$.brand')} AS brand,
    {_object('$.attribute_json', ", ".join([
        f"abv := {_number('$.attribute_json.abv')}",
        f"bottle_ml := {_number('$.attribute_json.bottle_ml')}",
        f"year := {_int('$.attribute_json.year')}",
        f"age := {_int('$.attribute_json.age')}",
        f"grape_variety := {_text('$.attribute_json.grape_variety')}",
    ]))} AS attribute_json
  FROM catalog_doc
)"""

ALL_TABLES = [TYPED_LOGS, PARSED_ORDERS, CLEAN_LOGS, CATALOG, NESTED_CATALOG, KEPT_QUOTES, TRADE_FACT]


def with_tables(select: str, extra: str = "", recursive: bool = False) -> str:
    """All derived-table CTEs, then ``extra`` CTEs if any, then ``select``.

    DuckDB only evaluates the CTEs that the statement uses. ``recursive`` allows ``extra`` to hold
    a recursive CTE.
    """
    ctes = ALL_TABLES + ([extra] if extra else [])
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",".join(ctes) + "\n" + select


TYPED_LOGS_SQL = with_tables(
    "SELECT source_file, line_no, timestamp, message_type, trace_id, details FROM typed_logs")
PARSED_ORDERS_SQL = with_tables(
    "SELECT source_file, line_no, trace_id, timestamp, transaction_type, code, units FROM parsed_orders")
CLEAN_LOGS_SQL = with_tables("SELECT * FROM clean_logs")
CATALOG_SQL = with_tables("SELECT * FROM flat_skus")
DAILY_PRICES_SQL = with_tables("SELECT * FROM daily_prices")
QUOTE_INTERVALS_SQL = with_tables("SELECT * FROM quote_intervals")
TRADE_FACT_SQL = with_tables("SELECT * FROM trade_fact")
NESTED_CATALOG_SQL = with_tables("SELECT * FROM nested_catalog")
PRICE_QUOTES_SQL = "SELECT timestamp, quote_id, price_usd FROM price_quotes"
PARTITIONED_FACT_SQL = with_tables(
    "SELECT *, CAST(year(date) AS INTEGER) AS trade_year, CAST(month(date) AS INTEGER) AS trade_month FROM trade_fact")
TRADE_FACT_FIRST_QUARTER_2024_SQL = with_tables(
    "SELECT * FROM trade_fact WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'")
