"""File readers: text lines, corpus folders, JSON Lines, delimited text,
fixed-schema CSV and folders of raw mail files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema that JSON inference gives for purchase events; declaring it skips the
# inference pass over the data.
PURCHASE_SCHEMA = T.StructType([
    T.StructField("buyingLocation", T.StringType()),
    T.StructField("customer", T.StructType([T.StructField("id", T.LongType()),
                                            T.StructField("tier", T.StringType())])),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("qty", T.LongType()),
                                                     T.StructField("sku", T.StringType())]))),
    T.StructField("note", T.StringType()),
    T.StructField("orderId", T.StringType()),
    T.StructField("orderTotal", T.DoubleType()),
    T.StructField("paymentType", T.StringType()),
    T.StructField("productCategory", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (value, without the line feed)."""
    return spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select("value")


def read_text_dir(spark: SparkSession, corpus_root: str, glob: str = "*.txt") -> DataFrame:
    """Lines of every file matching ``glob`` lying directly in a ``<corpus_root>/<dir>/`` folder.

    The glob is resolved by the file listing, so deeper folders (``notes/``)
    and other extensions are never opened.
    """
    return spark.read.text(f"{corpus_root.rstrip('/')}/*/{glob}", lineSep="\n").select("value")


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines with the schema inferred (or ``schema`` when given), one row per line.

    A line that is not a JSON object, blank ones and arrays included, gives nulls and its
    text in ``_corrupt_record``; the column is always present, null for valid lines.
    """
    if schema is None:
        schema = spark.read.option("columnNameOfCorruptRecord", "_corrupt_record").json(path, lineSep="\n").schema
    fields = [f for f in schema.fields if f.name != "_corrupt_record"]
    schema = T.StructType([*fields, T.StructField("_corrupt_record", T.StringType())])
    return parse_json_column(spark.read.text(path, lineSep="\n"), "value", schema)


def parse_json_column(df: DataFrame, body_col: str = "body", schema: T.StructType = PURCHASE_SCHEMA,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Parse a column of JSON objects under ``schema`` in one pass; bodies that are not
    exactly one complete object give nulls and their text in ``_corrupt_record``.

    A value of another type than its field's gives a null field. The parser itself stops
    after the first value it can read, so it gets the body as the first of two elements:
    only a whole object leaves a list of two.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    body = F.col(body_col)
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), T.ArrayType(schema), options)
    parsed = df.select(*keep, body.alias("_body"), listed.alias("_list"))
    good = F.coalesce((F.size("_list") == 2) & F.get("_list", F.lit(0)).isNotNull(), F.lit(False))
    return parsed.select(*keep, *(F.when(good, F.get("_list", F.lit(0))[f.name]).alias(f.name) if f.name != "_corrupt_record"
                                  else F.when(~good, F.col("_body")).alias(f.name) for f in schema.fields))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited text with a header line, column types inferred (one extra pass)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = "\t") -> DataFrame:
    """Headerless delimited lines cut at every ``sep``: fields bind by position,
    extra fields are dropped, missing or empty ones are null; no quoting."""
    fields = F.split(F.col("value"), sep if sep != "|" else r"\|", -1)
    cols = [F.nullif(F.get(fields, i), F.lit("")).alias(n) for i, n in enumerate(names)]
    return spark.read.text(path, lineSep="\n").select(*cols)


def feature_schema(n_features: int = 54, id_col: str | None = "sample_id", label_col: str = "label") -> T.StructType:
    """An optional bigint id, ``f0..f{n-1}`` and the label, all features and the label double."""
    fields = [T.StructField(id_col, T.LongType())] if id_col else []
    fields += [T.StructField(f"f{i}", T.DoubleType()) for i in range(n_features)]
    fields.append(T.StructField(label_col, T.DoubleType()))
    return T.StructType(fields)


def read_feature_csv(spark: SparkSession, path: str, n_features: int = 54, id_col: str | None = "sample_id") -> DataFrame:
    """Comma-separated samples under the fixed schema; the first line of each
    file is skipped whatever it holds, and empty fields read as null."""
    return spark.read.csv(path, schema=feature_schema(n_features, id_col), header=True, sep=",",
                          enforceSchema=True)


def read_mail_dir(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, content): the base name and exact bytes of every file in a folder."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
