"""Quality rules: surface counts of each text, and how much its n-grams resemble trusted documents.

Words and word pairs are hashed into buckets. Two multinomials over the buckets, one of
the trusted documents and one of the whole corpus, give each bucket a log-likelihood
ratio. Ratios are shifted and scaled so that over all n-grams of the corpus their mean is
0 and their standard deviation 1; a small set of trusted documents then spreads scores as
widely as a large one, and one threshold serves both. The mean over a document's n-grams
says whether its language looks more like the trusted documents than the corpus does. All
of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.common import checkpointed, join_by_size, materialise, words

BUCKETS = 10_000
#: N-grams of the corpus' own mix that are added to those of the trusted documents.
PRIOR_GRAMS = 1_000
#: Mean scaled log-likelihood ratio below which a document is rejected.
THRESHOLD = -0.2
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"


def _pairs(hashes: Column, step: int) -> Column:
    """Hashes of the runs that begin ``step`` places apart; the last ``step`` places have none."""
    joined = F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return F.slice(joined, 1, F.greatest(F.size(hashes) - step, F.lit(0)))


def repeated_words(windows: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows that a text has more than once; ``windows`` has the hash of each, in order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.transform(F.array(placed), lambda s: F.flatten(F.zip_with(
        F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))[0]
    covered = F.transform(F.array(F.sort_array(F.array_distinct(twins))), lambda p: F.aggregate(
        F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width))),
        F.lit(0), lambda total, x: total + x))[0]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered).cast("long")


def _hashes(word: Column) -> Column:
    return F.transform(word, lambda w: F.xxhash64(w))


def _bucket(gram_hash: Column) -> Column:
    return F.pmod(gram_hash, F.lit(BUCKETS)).cast("int")


def bucket_weights(docs: DataFrame, trusted: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> Column:
    """An array constant with the scaled log-likelihood ratio of every bucket, from all n-grams of all documents.

    ``trusted`` has the ids of the trusted documents. Every bucket counts once more than
    the corpus has it, and the trusted counts are smoothed towards the corpus. Where
    nothing is trusted, or everything, all ratios are zero.
    """
    good = checkpointed(trusted.select(F.col(doc_col).alias("id"), F.lit(1).alias("good")).distinct())
    text = join_by_size(docs.select(F.col(doc_col).alias("id"), F.col(text_col).alias("text")), good, "id", "left")
    split = materialise(text, word=words(F.col("text"))).select("good", "word")
    following = F.slice("word", 2, F.greatest(F.size("word"), F.lit(1))).alias("next")
    runs = split.select("good", F.inline(F.arrays_zip("word", following)))
    word, pair = F.xxhash64("word"), F.xxhash64(F.xxhash64("word"), F.xxhash64("next"))
    grams = runs.select("good", F.explode(F.array(_bucket(word), F.when(F.col("next").isNotNull(), _bucket(pair)))).alias("bucket"))
    grams = grams.where("bucket IS NOT NULL")
    counts = grams.groupBy("bucket").agg(F.count("*").alias("seen"), F.count("good").alias("seen_good"))
    spark = docs.sparkSession
    full = spark.range(BUCKETS).join(checkpointed(counts), F.col("id") == F.col("bucket"), "left").select(
        "id", (F.coalesce("seen", F.lit(0)) + 1).alias("seen"), F.coalesce("seen_good", F.lit(0)).alias("seen_good"))
    sums = full.agg(F.sum("seen").alias("all"), F.sum("seen_good").alias("all_good")).first()
    usual = F.col("seen") / sums["all"]
    ratio = F.log((F.col("seen_good") + PRIOR_GRAMS * usual) / (sums["all_good"] + PRIOR_GRAMS) / usual)
    ratios = full.select("id", usual.alias("usual"), ratio.alias("ratio"))
    mean, square = ratios.agg(F.sum(F.col("usual") * F.col("ratio")), F.sum(F.col("usual") * F.col("ratio") ** 2)).first()
    spread = max(square - mean * mean, 0.0) ** 0.5
    scaled = (F.col("ratio") - mean) / spread if spread > 1e-6 else F.lit(0.0)
    weights = [str(round(r["ratio"], 6)) for r in ratios.select("id", scaled.alias("ratio")).orderBy("id").collect()]
    return F.split(F.lit(",".join(weights)), ",").cast("array<double>")


def judge_quality(docs: DataFrame, trusted: DataFrame, doc_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Judge every whole text: ``row`` (all columns of ``docs``) and the struct ``quality``.

    Its fields: ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier one); ``n_repeat_words`` (words
    in windows of eight that the text has more than once); ``base_failed`` (too few words,
    or too many of them repeated); ``score`` (mean scaled log-likelihood ratio of its n-grams, null
    without words); ``kept``. Words are runs of characters other than ASCII white space;
    null texts have none and are rejected. Repeated rows are judged alike.
    """
    weights = bucket_weights(docs, trusted, doc_col, text_col)
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    step = materialise(docs.select(F.struct(*docs.columns).alias("row")), word=words(text))
    step = materialise(step, single=_hashes(F.col("word")), word_chars=F.length(F.array_join("word", ""))).drop("word")
    step = materialise(step, pair=_pairs(F.col("single"), 1))
    step = materialise(step, four=_pairs(F.col("pair"), 2))
    # Without four words in a row that come twice there are no eight.
    none = F.array().cast("array<bigint>")
    step = materialise(step, eight=F.when(F.size(F.array_distinct("four")) == F.size("four"), none)
                       .otherwise(_pairs(F.col("four"), 4))).drop("four")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    total = lambda grams: F.aggregate(grams, F.lit(0.0), lambda t, g: t + F.get(weights, _bucket(g)))
    step = materialise(
        step, n_words=F.size("single").cast("long"),
        n_symbols=F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        n_dup_lines=F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long"),
        n_repeat_words=repeated_words(F.col("eight")),
        score=(total(F.col("single")) + total(F.col("pair"))) / F.nullif(F.size("single") + F.size("pair"), F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return materialise(step, quality=F.struct(
        "n_words", F.col("word_chars").cast("long").alias("word_chars"), "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "score",
        (~failed & F.coalesce(F.col("score") >= threshold, F.lit(False))).alias("kept"))).select("row", "quality")
