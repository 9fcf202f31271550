"""Property checks of the split and tokenizer expressions against plain Python versions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lodestone.functions import text as tf

WS = " \t\n\x0b\x0c\r"
ALPHABET = st.sampled_from(list("ab A.é") + list(WS) + ["ж", "😀"])


def java_split_runs(s: str) -> list[str]:
    """Java's split on runs of white space: trailing empty tokens removed."""
    if s == "":
        return [""]
    parts = re.split(f"[{re.escape(WS)}]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_split_each_lower(s: str) -> list[str]:
    """MLlib tokenizer rules: lower-case, cut at every white-space character."""
    s = s.lower()
    if s == "":
        return [""]
    parts = re.split(f"[{re.escape(WS)}]", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def clean(s: str) -> str:
    kept = re.sub(f"[^a-zA-Z0-9{re.escape(WS)}]", "", s.lower())
    words = re.split(f"[{re.escape(WS)}]+", kept)
    return " ".join(w for w in words if len(w) > 1 and w not in tf.ENGLISH_STOP_WORDS)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=60, max_size=60))
def test_expressions_match_python(spark, texts):
    texts = texts + ["", "  ", " a", "a ", "The a an it's x 42"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", tf.whitespace_tokens("text").alias("w"), tf.ml_tokens("text").alias("m"),
                     tf.clean_text("text").alias("c")).collect()
    for r in rows:
        assert r.w == java_split_runs(r.text), r.text
        assert r.m == java_split_each_lower(r.text), r.text
        assert r.c == clean(r.text), r.text
