"""Order records from raw feed files: JSON lines and JSON arrays.

Each feed file is one row (file name, arrival time, whole text). ``.jsonl``
files hold one object per line; ``.json`` files hold one array of objects. A
record fits when it is a JSON object and every present, non-null value has its
field's type: a whole number for ``Row ID`` and ``Quantity``, a number for
``Price``, ``Discount`` and ``Profit``, a string for the rest. Missing keys give
NULL and other keys are ignored.

Each text is parsed once, into one variant per order field. A variant keeps the
JSON type of its value, so a quantity sent as the string ``"3"`` is told apart
from the number ``3``. Of a repeated key the last value counts. Text left over
behind a record or an array makes it unparseable, so nothing is lost unseen. All
of it runs in built-in expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw key, stored column name and JSON kind of each order field.
ORDER_FIELDS = [
    ("Row ID", "row_id", "whole"),
    ("Order ID", "order_id", "string"),
    ("Order Date", "order_date", "string"),
    ("Ship Date", "ship_date", "string"),
    ("Ship Mode", "ship_mode", "string"),
    ("Customer ID", "customer_id", "string"),
    ("Product ID", "product_id", "string"),
    ("Quantity", "quantity", "whole"),
    ("Price", "price", "number"),
    ("Discount", "discount", "number"),
    ("Profit", "profit", "number"),
]
ORDER_COLUMNS = [name for _, name, _ in ORDER_FIELDS]
_SPARK_TYPE = {"whole": "bigint", "number": "double", "string": "string"}
ORDER_SCHEMA = ", ".join(f"{name} {_SPARK_TYPE[kind]}" for _, name, kind in ORDER_FIELDS)

_FIELDS = ", ".join(f"`{key}`: variant" for key, _, _ in ORDER_FIELDS)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_unparsed"}


def _with_value(df: DataFrame, text: str, name: str, kind: str) -> DataFrame:
    """Add ``name``: the JSON value of type ``kind`` that makes up the whole of ``text``, or NULL.

    Spark's parser stops at the end of the first value. Here that value is a member of an object that ends with a seal,
    a hash of the text, so the parser only gets to the seal if nothing else stands between them.
    """
    seal = F.xxhash64(text).cast("string")
    sealed = F.concat(F.lit('{"value":'), F.col(text), F.lit(',"seal":"'), seal, F.lit('"}'))
    parsed = F.from_json(sealed, f"struct<value: {kind}, seal: string, _unparsed: string>", _STRICT)
    whole = (F.col("_parsed.seal") == seal) & F.col("_parsed._unparsed").isNull()
    return df.withColumn("_parsed", parsed).withColumn(name, F.when(whole, F.col("_parsed.value"))).drop("_parsed")


def _type_fits(json_type: Column, value: Column, kind: str) -> Column:
    """True when a field is missing, null or of its kind; ``json_type`` names its type (``VOID`` for null)."""
    integer = json_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    if kind == "string":
        good = json_type == "STRING"
    elif kind == "whole":
        good = (integer | json_type.rlike(r"^DECIMAL\([0-9]+,0\)$")) & value.isNotNull()
    else:
        good = integer | json_type.isin("DOUBLE", "FLOAT") | json_type.startswith("DECIMAL")
    return F.coalesce(good | (json_type == "VOID"), F.lit(True))


def _typed_fields(records: DataFrame) -> DataFrame:
    """Replace the variants in ``record`` by the order columns; a mistyped value is NULL.

    ``fits`` tells whether the record is an object whose fields all have their types.
    """
    kept = [c for c in records.columns if c != "record"]
    types = {f"{name}_type": F.schema_of_variant(F.col("record")[key]) for key, name, _ in ORDER_FIELDS}
    values = {
        name: F.try_variant_get(F.col("record")[key], "$", _SPARK_TYPE[kind]) for key, name, kind in ORDER_FIELDS
    }
    fits = {name: _type_fits(F.col(f"{name}_type"), F.col(name), kind) for _, name, kind in ORDER_FIELDS}
    all_fit = F.col("is_object")
    for fit in fits.values():
        all_fit = all_fit & fit
    typed = [F.when(fit, F.col(name)).alias(name) for name, fit in fits.items()]
    # Exploding an array of one keeps Spark from parsing again for a filter on the result.
    checked = F.array(F.struct(*typed, all_fit.alias("fits")))
    return records.withColumns(types | values).select(*kept, F.inline(checked))


def jsonl_lines(feed: DataFrame) -> DataFrame:
    """Non-empty lines of ``.jsonl`` files: ``file_name``, ``record_no`` (1-based), ``text``."""
    files = feed.where(F.col("file_name").endswith(".jsonl"))
    lines = F.filter(F.split(F.col("body"), "\n"), lambda s: s != F.lit(""))
    return files.select("file_name", F.posexplode(lines).alias("pos", "text")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("record_no"), "text"
    )


def jsonl_records(feed: DataFrame) -> DataFrame:
    """Every non-empty ``.jsonl`` line with its order columns, ``is_object`` and ``fits``."""
    parsed = _with_value(jsonl_lines(feed), "text", "record", f"struct<{_FIELDS}>")
    return _typed_fields(parsed.withColumn("is_object", F.col("record").isNotNull()))


def _all_objects() -> Column:
    """True when ``records`` is an array of objects."""
    return F.coalesce(F.forall("records", lambda record: record.isNotNull()), F.lit(False))


def json_files(feed: DataFrame) -> DataFrame:
    """``.json`` files with their ``records``, and whether each ``parses`` as an array of objects."""
    files = feed.where(F.col("file_name").endswith(".json"))
    parsed = _with_value(files, "body", "records", f"array<struct<{_FIELDS}>>")
    return parsed.select("file_name", "records", _all_objects().alias("parses"))


def json_array_records(feed: DataFrame) -> DataFrame:
    """Elements of every ``.json`` file that parses: ``file_name``, ``record_no``, order columns and ``fits``."""
    return array_elements(json_files(feed))


def array_elements(docs: DataFrame) -> DataFrame:
    """Elements of the parsed ``.json`` documents (as :func:`json_files` gives) that parse."""
    records = F.when(F.col("parses"), F.col("records"))
    exploded = docs.select("file_name", F.posexplode(records).alias("pos", "record"))
    return _typed_fields(
        exploded.select("file_name", (F.col("pos") + 1).cast("int").alias("record_no"), "record", F.lit(True).alias("is_object"))
    )


def _typed(records: DataFrame) -> DataFrame:
    return records.where("fits").select("file_name", *ORDER_COLUMNS)


def scan_json_lines(feed: DataFrame) -> DataFrame:
    """Typed order rows of every fitting ``.jsonl`` record, with ``file_name``."""
    return _typed(jsonl_records(feed))


def load_json_arrays(feed: DataFrame) -> DataFrame:
    """Typed order rows of every fitting element of every ``.json`` file that parses."""
    return _typed(json_array_records(feed))


def scan_json_permissive(feed: DataFrame) -> DataFrame:
    """One row per non-empty ``.jsonl`` line; records that do not fit keep their text.

    A line that is not an object has NULL values; a mistyped object keeps its
    well-typed values. ``corrupt_record`` is NULL for fitting records.
    """
    recs = jsonl_records(feed)
    return recs.select(
        "file_name",
        *ORDER_COLUMNS,
        F.when(~F.col("fits"), F.col("text")).alias("corrupt_record"),
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Every feed problem: ``file_name``, ``record_no`` and ``reason``.

    ``unparseable_file``: a ``.json`` body that is not an array of objects;
    ``unparseable_record``: a ``.jsonl`` line that is not an object;
    ``bad_type``: an object with a present non-null value of the wrong type.
    """
    docs = json_files(feed)
    return problems_of(jsonl_records(feed), docs, array_elements(docs))


def typed_records(lines: DataFrame, elements: DataFrame) -> DataFrame:
    """Typed order rows of the fitting parsed lines and array elements."""
    return _typed(lines).unionByName(_typed(elements))


def problems_of(lines: DataFrame, docs: DataFrame, elements: DataFrame) -> DataFrame:
    """The problems of already parsed lines, documents and elements (see :func:`quarantine`)."""
    bad_files = docs.where(~F.col("parses")).select(
        "file_name", F.lit(None).cast("int").alias("record_no"), F.lit("unparseable_file").alias("reason")
    )
    bad_lines = lines.where(~F.col("fits")).select(
        "file_name",
        "record_no",
        F.when(F.col("is_object"), "bad_type").otherwise("unparseable_record").alias("reason"),
    )
    bad_elements = elements.where(~F.col("fits")).select(
        "file_name", "record_no", F.lit("bad_type").alias("reason")
    )
    return bad_files.unionByName(bad_lines).unionByName(bad_elements)


def record_keys(feed: DataFrame) -> DataFrame:
    """Every key of every JSON object in the feed that parses, one row per key: ``raw_name``."""
    files = feed.where(F.col("file_name").endswith(".json"))
    arrays = _with_value(files, "body", "records", "array<struct<_: string>>").where(_all_objects())
    elements = arrays.select(F.explode(F.from_json("body", "array<string>", _STRICT)).alias("text"))
    lines = _with_value(jsonl_lines(feed), "text", "record", "struct<_: string>").where("record IS NOT NULL")
    texts = lines.select("text").unionByName(elements)
    return texts.select(F.explode(F.json_object_keys("text")).alias("raw_name"))
