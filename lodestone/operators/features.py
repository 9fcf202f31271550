"""Feature engineering on DataFrames: vectors, category indices, indicators
and hashed term counts, built on MLlib transformers and SQL array functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.sources.tables import stored


def assembler(input_cols: Sequence[str], output_col: str = "features", suffix: str = "",
              handle_invalid: str = "skip") -> VectorAssembler:
    """A ``VectorAssembler`` over ``input_cols`` (each with an optional name suffix)."""
    return VectorAssembler(inputCols=[c + suffix for c in input_cols], outputCol=output_col,
                           handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, input_cols: Sequence[str], output_col: str = "features",
                      keep: Sequence[str] = (), as_array: bool = True) -> DataFrame:
    """Pack ``input_cols`` in order into one vector per row; rows with a null input drop out.

    With ``as_array`` the vector is returned as ``array<double>``.
    """
    out = assembler(input_cols, output_col).transform(df.select(*keep, *input_cols))
    vec = vector_to_array(F.col(output_col)) if as_array else F.col(output_col)
    return out.select(*keep, vec.alias(output_col))


def string_indexer(input_cols: Sequence[str], suffix: str = "_idx",
                   handle_invalid: str = "error") -> StringIndexer:
    """One ``StringIndexer`` for all columns: index by descending frequency, ties alphabetical."""
    cols = list(input_cols)
    if not cols:
        raise ValueError("index_strings needs at least one column")
    return StringIndexer(inputCols=cols, outputCols=[c + suffix for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def fit_string_indexer(df: DataFrame, input_cols: Sequence[str], suffix: str = "_idx") -> StringIndexerModel:
    cols = list(input_cols)
    if not cols:
        raise ValueError("index_strings needs at least one column")
    return string_indexer(cols, suffix).fit(df.select(*cols))


def _indexed(counts: DataFrame) -> DataFrame:
    """Add ``index``: the place of each value by descending frequency, ties alphabetical.

    Values are sorted in ranges, each numbered by itself; how many lie in earlier ranges
    comes from a table with one row a range.
    """
    order = [F.desc("frequency"), F.asc("value")]
    ranges = stored(counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "string-index")
    earlier = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select("_range", F.coalesce(earlier, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1 + F.col("_before")
    return ranges.join(F.broadcast(before), "_range").withColumn("index", place.cast("double")).select(*counts.columns, "index")


def index_strings(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """(value, frequency, index) for every non-null value of ``cols``.

    One column gives exactly those columns; several give a leading ``column``
    naming each value's source. Indexes equal those of ``fit_string_indexer``, but no
    list of values is gathered, so a column may have any number of them.
    """
    names = [cols] if isinstance(cols, str) else list(cols)
    if not names:
        raise ValueError("index_strings needs at least one column")
    parts = [_indexed(df.where(F.col(name).isNotNull()).groupBy(F.lit(name).alias("column"), F.col(name).cast("string").alias("value"))
                      .agg(F.count(F.lit(1)).alias("frequency"))) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop("column") if isinstance(cols, str) else out


def one_hot_encode(df: DataFrame, index_cols: Sequence[str], suffix: str = "_vec",
                   keep: Sequence[str] = (), as_array: bool = True) -> DataFrame:
    """Index columns to indicator vectors keeping the last category's slot."""
    cols = list(index_cols)
    if not cols:
        raise ValueError("one_hot_encode needs at least one column")
    enc = OneHotEncoder(inputCols=cols, outputCols=[c + suffix for c in cols], dropLast=False)
    out = enc.fit(df).transform(df)
    vecs = [(vector_to_array(F.col(c + suffix)) if as_array else F.col(c + suffix)).alias(c + suffix)
            for c in cols]
    return out.select(*keep, *cols, *vecs)


def decode_one_hot(vector: Column) -> Column:
    """0-based position of the first non-zero entry as double; null when there is
    none or when any entry is null. Takes an ``array<double>`` column."""
    arr = vector
    pos = F.array_position(F.transform(arr, lambda x: x != 0), True)
    has_null = F.exists(arr, lambda x: x.isNull())
    return (F.when(has_null | (pos == 0), F.lit(None).cast("double"))
            .otherwise((pos - 1).cast("double")))


def decode_one_hot_columns(cols: Sequence[str]) -> Column:
    """``decode_one_hot`` over indicator columns given by name, built without
    lambdas: the flags are an array of comparisons and nulls are counted with
    ``array_compact``, so the whole expression stays in generated code."""
    names = list(cols)
    flags = F.array(*[F.col(c) != 0 for c in names])
    pos = F.array_position(flags, True)
    has_null = F.size(F.array_compact(F.array(*[F.col(c) for c in names]))) < len(names)
    return (F.when(has_null | (pos == 0), F.lit(None).cast("double"))
            .otherwise((pos - 1).cast("double")))


def hashing_tf(num_features: int, input_col: str = "tokens", output_col: str = "tf") -> HashingTF:
    """Raw term counts in ``num_features`` hash buckets (MLlib's murmur3 of UTF-8 bytes), no IDF."""
    return HashingTF(numFeatures=num_features, inputCol=input_col, outputCol=output_col)


# A vector's struct form (``VectorUDT.sqlType``): type 0 sparse, 1 dense.
VECTOR_STRUCT = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def sparse_counts(df: DataFrame, vector_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """A count vector as ascending non-zero ``buckets``, their ``counts`` and the ``total``.

    The vector is read through its struct form (``to_json``/``from_json``), so a
    sparse vector's indices and values come out directly, with work in
    proportion to its non-zeros rather than to its size. Dense vectors fall
    back to scanning their positions.
    """
    as_struct = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), VECTOR_STRUCT)["v"]
    staged = df.select(*keep, as_struct.alias("_v"))
    sparse = F.col("_v.type") == 0
    pairs = F.filter(F.arrays_zip(F.col("_v.indices").alias("b"), F.col("_v.values").alias("c")),
                     lambda x: x["c"] != 0)
    values = F.col("_v.values")
    dense_buckets = F.filter(F.sequence(F.lit(0), F.size(values) - 1), lambda i: F.element_at(values, i + 1) != 0)
    empty = F.array().cast("array<int>")
    buckets = F.when(sparse, pairs["b"]).when(F.size(values) > 0, dense_buckets).otherwise(empty)
    counts = F.when(sparse, pairs["c"]).otherwise(F.array_remove(values, 0.0))
    return (staged.select(*keep, buckets.alias("buckets"), counts.alias("counts"))
            .select(*keep, "buckets", "counts",
                    F.aggregate("counts", F.lit(0.0), lambda acc, x: acc + x).alias("total")))


def labelled_columns(df: DataFrame, label_col: str = "_c0", file_col: str = "_c1") -> DataFrame:
    """Positional manifest fields named and cast: label as double, file name as text."""
    return df.select(F.col(label_col).cast("double").alias("label"), F.col(file_col).alias("file_name"))


def flag_predictions(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                     out_col: str = "result") -> DataFrame:
    """Adds ``OK`` when the prediction equals the label, else ``WRONG`` (also for nulls)."""
    ok = F.coalesce(F.col(label_col) == F.col(prediction_col), F.lit(False))
    return df.withColumn(out_col, F.when(ok, "OK").otherwise("WRONG"))
