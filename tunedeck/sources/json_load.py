"""Bulk loads of raw JSON text into typed staging rows, with bad records set aside.

Two binding modes, as a warehouse bulk load offers them:

* by a positional key list (``parse_lines_by_paths``): staging column n takes the
  value at the n-th JSON path;
* by key name (``parse_documents_by_name``): each staging column takes the
  top-level key of the same name, exactly and case-sensitively.

Parsing is ``from_json`` with an all-text schema, evaluated on the executors with
no shuffle. A record is bad when it is empty, is not exactly one JSON object, or
holds a value its column cannot take; bad records carry a reason instead of
failing the whole load.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunedeck.operators.conform import truncate_to_whole
from tunedeck.schemas import TableSpec

_WHOLE_LIMIT = 10**18
_END = "tunedeck-end"


def path_to_key(json_path: str) -> str | None:
    """The top-level key of a JSON path such as ``$['firstName']`` or ``$.ts``.

    Returns None for a path that goes below the top level.
    """
    m = re.fullmatch(r"\$\[\s*'([^']*)'\s*\]|\$\[\s*\"([^\"]*)\"\s*\]|\$\.([A-Za-z_][A-Za-z0-9_]*)", json_path.strip())
    if not m:
        return None
    return next(g for g in m.groups() if g is not None)


def _elements(text: Column, element: T.DataType) -> Column:
    """The text as the first element of a JSON array, followed by one that marks its end.

    Cut-off text, trailing text and two joined objects all keep the mark from
    being the second element. Only strict JSON is read.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":""}}]')), T.ArrayType(element), strict)


def _is_one(text: Column, elements: Column, mark: Column) -> Column:
    return F.coalesce((F.size(elements) == 2) & mark & text.rlike(r"^\s*\{"), F.lit(False))


def is_one_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding blanks allowed)."""
    elements = _elements(text, T.StringType())
    return _is_one(text, elements, F.get(elements, F.lit(1)) == f'{{"{_END}":""}}')


def _number_text(text: Column, key: str, parsed: Column) -> Column:
    """The literal text of a number given for ``key``; null if there is none equal to ``parsed``.

    ``from_json`` re-renders numbers read as text (a value written 1508672143156.0
    comes back as 1.508672143156E12), so numbers are taken from the record's own
    text. A nested object may give a number for the same key, before or after.
    """
    pattern = F.lit('"' + re.escape(key) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)')
    value = parsed.try_cast("double")
    first = F.regexp_extract(text, '"' + re.escape(key) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    equal = F.filter(F.regexp_extract_all(text, pattern), lambda n: n.try_cast("double") == value)
    return F.when(first.try_cast("double") == value, first).otherwise(F.get(equal, F.lit(0)))


def _key_text(text: Column, parsed: Column, key: str, dtype: T.DataType) -> Column:
    """The value of ``key`` as text, numbers exactly as written in the record.

    Integers come back from the parser digit for digit, so only decimal columns,
    and text columns whose value is a bare number, look the number up in the
    record's own text; CASE evaluation skips the lookup for every other value.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return parsed
    written = _number_text(text, key, parsed)
    if isinstance(dtype, T.DecimalType):
        return F.when(parsed.isNotNull(), F.coalesce(written, parsed))
    return F.when(parsed.rlike(r"^-?[0-9][0-9.eE+-]*$"), F.coalesce(written, parsed)).otherwise(parsed)


def _convert(value: Column, dtype: T.DataType) -> Column:
    """The typed value of a column; null where ``value`` is null, or is text that the column cannot take."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        exact = value.try_cast(T.DecimalType(38, 18))
        return F.when(F.abs(exact) < F.lit(_WHOLE_LIMIT), truncate_to_whole(exact, dtype))
    return value.try_cast(dtype)


def _converted(values: Column, spec: TableSpec) -> list[Column]:
    """The typed value of every column, then for each column that is not text whether the record gives it a value.

    '' is no value in such a column. ``_reason`` tells from both which values are bad, without converting them again.
    """
    typed = [_convert(values[f.name], f.dataType).alias(f.name) for f in spec.schema.fields]
    return [*typed, *[(F.coalesce(values[c], F.lit("")) != "").alias(f"_has_{c}") for c in _not_text(spec)]]


def _not_text(spec: TableSpec) -> list[str]:
    return [f.name for f in spec.schema.fields if not isinstance(f.dataType, T.StringType)]


def _record_type(keys: Sequence[str | None]) -> T.StructType:
    """All-text fields for the top-level keys, and the mark of a record's end."""
    return T.StructType([T.StructField(k, T.StringType()) for k in dict.fromkeys([*(k for k in keys if k), _END])])


def _values(text: Column, record: Column, spec: TableSpec, keys: Sequence[str | None], paths: Sequence[str]) -> Column:
    """A struct with the value of every staging column as text."""
    found = [
        F.get_json_object(text, path) if key is None else _key_text(text, record.getField(key), key, field.dataType)
        for field, key, path in zip(spec.schema.fields, keys, paths)
    ]
    return F.struct(*[v.alias(c) for c, v in zip(spec.columns, found)])


def _reason(text: Column, one: Column, converted: Callable[[str], Column], spec: TableSpec) -> Column:
    """Why a record is bad; null when it is good. ``converted`` gives the columns of ``_converted`` by name."""
    reason = F.when(~F.coalesce(text, F.lit("")).rlike(r"\S"), F.lit("empty")).when(~one, F.lit("not exactly one JSON object"))
    for c in _not_text(spec):
        reason = reason.when(converted(f"_has_{c}") & converted(c).isNull(), F.lit(f"bad value for {c}"))
    return reason


def parse_lines_by_paths(lines: DataFrame, spec: TableSpec, json_paths: Sequence[str]) -> DataFrame:
    """Parse (src_file, line_no, line) rows; adds the staging columns and ``_reason``.

    ``json_paths`` lists the path feeding each staging column, in column order.

    The work is split over steps (parse, pick values, convert, judge) so that each
    line is parsed once and expressions stay small. Steps hand over their structs
    through ``inline``, a generator: the optimizer cannot fold field reads back
    into the parse, which would turn each into its own ``from_json``.
    """
    if len(json_paths) != len(spec.schema.fields):
        raise ValueError(f"{len(json_paths)} JSON paths for {len(spec.schema.fields)} columns of {spec.name}")
    keys, line = [path_to_key(p) for p in json_paths], F.col("line")

    def step(rows: DataFrame, *columns: Column) -> DataFrame:
        return rows.select("src_file", "line_no", "line", F.inline(F.array(F.struct(*columns))))

    parsed = step(lines, _elements(line, _record_type(keys)).alias("_all"))
    one = _is_one(line, F.col("_all"), F.get("_all", F.lit(1)).getField(_END) == "")
    picked = step(parsed, one.alias("_one"), _values(line, F.get("_all", F.lit(0)), spec, keys, json_paths).alias("_v"))
    judged = step(picked, "_one", *_converted(F.col("_v"), spec))
    return judged.select("src_file", "line_no", *spec.columns, _reason(line, F.col("_one"), F.col, spec).alias("_reason"))


def object_texts(body: Column) -> Column:
    """The texts of a body's JSON objects, one after the other with or without white space between.

    The body is cut wherever one object may end and the next begin, and pieces are
    joined again until they make an object, since a text value may hold ``} {``
    too. What is left over comes last.
    """
    pieces = F.split(F.coalesce(body, F.lit("")), r"(?<=\})(?=\s*\{)")
    start = F.struct(F.array().cast("array<string>").alias("whole"), F.lit("").alias("open"))

    def join(so_far: Column, piece: Column) -> Column:
        text = F.concat(so_far["open"], piece)
        done = F.struct(F.array_append(so_far["whole"], text).alias("whole"), F.lit("").alias("open"))
        return F.when(is_one_object(text), done).otherwise(F.struct(so_far["whole"].alias("whole"), text.alias("open")))

    return F.aggregate(pieces, start, join, lambda end: F.filter(F.array_append(end["whole"], end["open"]), lambda p: p.rlike(r"\S")))


def parse_documents_by_name(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse (src_file, body) rows into one row per JSON object of each body.

    If any part of a body is bad, the whole body is: it gives one row, with the
    reason. A body is judged in its own row, so nothing is shuffled, and a file
    listed twice loads twice.
    """
    keys = spec.columns

    def step(rows: DataFrame, part: Callable[[Column], Column]) -> DataFrame:
        return rows.select("src_file", F.inline(F.array(F.struct(F.transform("_parts", part).alias("_parts")))))

    def parse(text: Column) -> Column:
        return F.struct(text.alias("text"), _elements(text, _record_type(keys)).alias("all"))

    def pick(part: Column) -> Column:
        one = _is_one(part["text"], part["all"], F.get(part["all"], F.lit(1)).getField(_END) == "")
        values = _values(part["text"], F.get(part["all"], F.lit(0)), spec, keys, keys)
        return F.struct(part["text"].alias("text"), one.alias("one"), values.alias("values"))

    def convert(part: Column) -> Column:
        return F.struct(part["text"].alias("_text"), part["one"].alias("_one"), *_converted(part["values"], spec))

    def reason(row: Column) -> Column:
        return _reason(row["_text"], row["_one"], row.getField, spec)

    texts = docs.select("src_file", F.inline(F.array(F.struct(object_texts(F.col("body")).alias("_parts")))))
    rows = step(step(step(texts, parse), pick), convert).withColumnRenamed("_parts", "_rows")
    verdict = F.when(F.size("_rows") == 0, F.lit("empty")).otherwise(F.array_max(F.transform("_rows", reason)))
    rows = rows.withColumn("_reason", verdict)
    loaded = rows.select("src_file", "_reason", F.explode_outer(F.when(F.col("_reason").isNull(), F.col("_rows"))).alias("_row"))
    return loaded.select("src_file", *[F.col(f"_row.{c}").alias(c) for c in spec.columns], "_reason")


def good_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return parsed.where(F.col("_reason").isNull()).select(*spec.columns)


def bad_rows(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One quarantine row per bad record: its keys and the reason. A file listed twice gives one."""
    return (
        parsed.where(F.col("_reason").isNotNull())
        .select(*keys, F.col("_reason").alias("reason"))
        .dropDuplicates([*keys])
    )


def json_paths_in_order(log_jsonpaths: DataFrame) -> list[str]:
    """The positional key list as a Python list (a fixed, tiny metadata table)."""
    rows = log_jsonpaths.orderBy("col_pos").select("json_path").collect()
    return [r["json_path"] for r in rows]


def key_profile(texts: DataFrame, source: str, loaded_keys: Sequence[str]) -> DataFrame:
    """Top-level keys and value types of the JSON objects in ``texts``, a column of arrays named ``objects``.

    Arrays with a text that is not exactly one object are left out. ``is_loaded``
    tells whether a key is one of ``loaded_keys``.
    """
    good = texts.where((F.size("objects") > 0) & F.forall("objects", is_one_object))
    values = F.expr("cast(try_parse_json(_text) as map<string, variant>)")
    kinds = F.transform_values(values, lambda _, v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")))
    # One entry without a key counts the object itself.
    entries = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("").alias("value"))),
        F.coalesce(F.map_entries(kinds), F.array()),
    )
    kind = F.regexp_extract("value", "^[A-Z]*", 0)
    value_type = (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind == "ARRAY", "array").when(kind == "OBJECT", "object").otherwise("number")
    )
    counts = (
        good.select(F.explode("objects").alias("_text"))
        .select(F.inline(entries))
        .groupBy(F.col("key").alias("json_key"), value_type.alias("value_type"))
        .agg(F.count("*").alias("objects"))
        .withColumn("source", F.lit(source))
    )
    everything = F.max(F.when(F.col("json_key").isNull(), F.col("objects"))).over(Window.partitionBy("source"))
    return (
        counts.withColumn("all_objects", everything)
        .where("json_key is not null")
        .select("source", "json_key", "value_type", "objects", "all_objects", F.col("json_key").isin(*loaded_keys).alias("is_loaded"))
    )
