"""Mail body decoding and markup stripping, as small per-row helpers for
Arrow-batched pandas UDFs (the Python standard library's ``email`` and
``html.parser`` do the parsing; Spark partitions and schedules the work)."""

from __future__ import annotations

import codecs
import email
import email.policy
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Elements after and before which visible text is separated by a space; any
# other element (b, a, span, ...) joins its text to its neighbours.
BLOCK_TAGS = frozenset((
    "address", "applet", "article", "aside", "audio", "blockquote", "body", "br", "canvas", "caption",
    "center", "col", "colgroup", "dd", "del", "details", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "frame", "frameset", "h1", "h2", "h3", "h4", "h5", "h6",
    "head", "header", "hgroup", "hr", "html", "iframe", "ins", "li", "link", "listing", "main",
    "marquee", "math", "menu", "meta", "nav", "noframes", "noscript", "ol", "p", "plaintext", "pre",
    "section", "summary", "svg", "table", "tbody", "td", "template", "tfoot", "th", "thead", "title",
    "tr", "ul", "video",
))
# Elements whose content is not visible text.
HIDDEN_TAGS = frozenset(("script", "style"))

_SPACE_RUN = re.compile(r"\s+")  # Unicode white space, non-breaking space included


def _decode_part(part: email.message.Message) -> str | None:
    payload = part.get_payload(decode=True)
    if payload is None:
        return ""
    charset = part.get_content_charset() or "us-ascii"
    try:
        codecs.lookup(charset)
    except LookupError:
        return None
    return payload.decode(charset, errors="replace")


def mail_body(raw: bytes | None) -> str | None:
    """Decoded body text of one raw message.

    A leading mbox ``From `` line is skipped and a missing Content-Type means
    text/plain. A text message gives its content; a multipart message gives
    its direct text children joined with nothing between (nested multiparts
    and other children add nothing). Any other type, or an unknown charset,
    gives None.
    """
    if raw is None:
        return None
    data = bytes(raw)
    if data.startswith(b"From "):
        cut = data.find(b"\n")
        data = b"" if cut < 0 else data[cut + 1:]
    try:
        msg = email.message_from_bytes(data, policy=email.policy.compat32)
        if msg.get_content_maintype() == "text":
            return _decode_part(msg)
        if msg.get_content_maintype() == "multipart" and msg.is_multipart():
            texts = []
            for child in msg.get_payload():
                if child.get_content_maintype() == "text":
                    text = _decode_part(child)
                    if text is None:
                        return None
                    texts.append(text)
            return "".join(texts)
        return None
    except Exception:
        return None


class _VisibleText(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.out: list[str] = []
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        if tag in BLOCK_TAGS:
            self.out.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.out.append(" ")

    def handle_endtag(self, tag):
        if tag in HIDDEN_TAGS and self.hidden:
            self.hidden -= 1
        if tag in BLOCK_TAGS:
            self.out.append(" ")

    def handle_data(self, data):
        if not self.hidden:
            self.out.append(data)


def visible_text(markup: str | None) -> str:
    """Visible text of markup or plain text; None gives ``''``.

    Tags and comments go, script and style content goes, the title stays,
    entities are decoded, block elements and ``<br>`` separate words, and
    white space (non-breaking space too) collapses to single spaces.
    """
    if markup is None:
        return ""
    parser = _VisibleText()
    try:
        parser.feed(markup)
        parser.close()
    except Exception:
        pass
    return _SPACE_RUN.sub(" ", "".join(parser.out)).strip()


def mail_text(raw: bytes | None) -> str:
    """Visible text of a raw message: ``visible_text(mail_body(raw))``."""
    return visible_text(mail_body(raw))


@pandas_udf(StringType())
def mail_body_udf(content: pd.Series) -> pd.Series:
    return content.map(mail_body)


@pandas_udf(StringType())
def visible_text_udf(markup: pd.Series) -> pd.Series:
    return markup.map(visible_text)


@pandas_udf(StringType())
def mail_text_udf(content: pd.Series) -> pd.Series:
    return content.map(mail_text)


# Spark neither repeats nor moves what it takes for non-deterministic, so a filter on the
# text doesn't make it decode every message twice.
mail_text_udf = mail_text_udf.asNondeterministic()
