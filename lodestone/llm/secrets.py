"""Secret scans that read every text version once.

A ledger of Parquet files records, by the SHA-256 digest of a text (its blob) and by rule
and version, what was found. A scan looks up all blobs of a table, searches only those
that the ledger lacks under the rules at hand, appends what it finds, and joins the
findings back to every row that holds the blob. All of it is Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.common import checkpointed, join_by_size


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, from left to right without overlap, whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


#: What stands between the pieces of a key: white space, also in escaped form, and marks of quotes and strings.
_GAP = r"""(?:[\s>"'+]|\\[nrt])*+"""
#: A private key from its first line to its END line. Where that is missing, to the end of
#: the lines of base64 text, before which there may be headers.
_PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    "[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Za-z][A-Za-z-]*+: [^\r\n\\]*+)*+(?:{_GAP}[A-Za-z0-9+/]{{20,}}+=*+)++"
    r"(?:(?:\r?\n|\\n)[A-Za-z0-9+/]++=*+(?=\s|\\|$))?)?")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
    Rule("private_key", _PRIVATE_KEY, version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
SPANS = "array<struct<start: bigint, end: bigint>>"
LEDGER_SCHEMA = f"blob binary, kind string, version int, spans {SPANS}"


def _find(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob, rule, start, end`` of every match in each ``text``, under the rules numbered in ``todo``.

    The text between matches gives the positions: a match starts where everything before it ends.
    """
    text, tried = F.col("text"), []
    for number, rule in enumerate(rules):
        matched = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
        tried.append(F.when(F.array_contains("todo", number) & text.rlike(rule.pattern), F.struct(
            F.lit(number).alias("rule"), F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matched(0).alias("hit"),
                                                      matched(rule.group).alias("part")).alias("matches"))))
    found = blobs.select("blob", F.explode(F.array_compact(F.array(*tried))).alias("r"))
    found = found.select("blob", "r.rule", F.posexplode("r.matches").alias("at", "m")).select(
        "blob", "rule", "at", *(F.length(F.col("m")[c]).cast("long").alias(c) for c in ("gap", "hit", "part")))
    before = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.coalesce("hit", F.lit(0))).over(before)
    least = F.element_at(F.array(*(F.lit(r.least) for r in rules)), F.col("rule") + 1)
    return found.withColumn("end", end).where(F.col("part") >= least).select(
        "blob", "rule", (F.col("end") - F.col("hit")).alias("start"), "end")


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, doc_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """``doc_id, blob, found`` for every row of ``docs``: the secrets in its whole text.

    ``found`` lists structs ``start, rank, kind, end`` in that order: the characters from
    ``start`` on, before ``end``; ``rank`` is the rule's place in ``rules``. ``ledger`` is a
    folder, made if missing, which scans share and append to. A text is searched once
    however many rows hold it, and not again in later scans unless a rule is new or its
    ``version`` changed. Null texts count as empty. ``doc_col`` is unique and not null.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    paths = checkpointed(docs.select(F.col(doc_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("blob")))
    current = F.broadcast(spark.createDataFrame([(r.kind, r.version, i) for i, r in enumerate(rules)],
                                                "kind string, version int, rule int"))
    blobs = paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    todo = F.array(*(F.lit(i) for i in range(len(rules))))
    if _exists(spark, ledger):
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).join(current, ["kind", "version"])
        blobs = blobs.join(known.groupBy("blob").agg(F.collect_set("rule").alias("done")), "blob", "left")
        todo = F.array_except(todo, F.coalesce("done", F.array().cast("array<int>")))
    blobs = checkpointed(blobs.select("doc_id", "blob", todo.alias("todo")).where("size(todo) > 0"))
    texts = docs.select(F.col(doc_col).alias("doc_id"), text.alias("text"))
    spans = _find(join_by_size(texts, blobs, "doc_id"), rules).groupBy("blob", "rule").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    searched = blobs.select("blob", F.explode("todo").alias("rule"))
    (searched.join(spans, ["blob", "rule"], "left").join(current, "rule")
     .select("blob", "kind", "version", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
     .write.mode("append").parquet(ledger))

    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where("size(spans) > 0").join(current, ["kind", "version"])
    found = known.select("blob", "kind", F.col("rule").alias("rank"), F.explode("spans").alias("s")).distinct()
    found = found.groupBy("blob").agg(F.sort_array(F.collect_list(
        F.struct("s.start", "rank", "kind", "s.end"))).alias("found"))
    return join_by_size(paths, checkpointed(found), "blob", "left").select(
        "doc_id", "blob", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))


def redacted(text: Column, found: Column) -> Column:
    """``text`` with each secret replaced by its kind in brackets; of overlapping ones the first gives the kind."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        mark = F.when(span["start"] >= done["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(done["out"], kept, mark).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, step, rest)).otherwise(text)
