import base64

from lodestone.functions.mail import mail_body, visible_text
from lodestone.operators import mail
from lodestone.plans import classify, mail as q

# Every message below is made up for the test.
PLAIN = b"From someone@example.org Mon Jan 1 00:00:00 2024\nSubject: hi\n\nhello there\n"
NO_TYPE = b"Subject: hi\n\nplain body\n"
B64 = (b"Content-Type: text/plain; charset=utf-8\nContent-Transfer-Encoding: base64\n\n"
       + base64.b64encode("café ok".encode()) + b"\n")
QP = b"Content-Type: text/plain; charset=iso-8859-1\nContent-Transfer-Encoding: quoted-printable\n\ncaf=E9\n"
UNKNOWN = b"Content-Type: text/plain; charset=x-unknown-7\n\nbody\n"
IMAGE = b"Content-Type: image/png\nContent-Transfer-Encoding: base64\n\niVBORw0K\n"
TWO_PARTS = (b'Content-Type: multipart/alternative; boundary="b"\n\n--b\nContent-Type: text/plain\n\none\n'
             b'--b\nContent-Type: text/html\n\ntwo\n--b--\n')
FORWARDED = b"Content-Type: message/rfc822\n\nContent-Type: text/plain\n\ninner text\n"
NESTED = (b'Content-Type: multipart/mixed; boundary="o"\n\n--o\n'
          b'Content-Type: multipart/alternative; boundary="i"\n\n--i\nContent-Type: text/plain\n\ninner\n--i--\n'
          b'--o\nContent-Type: image/png\n\nxx\n--o--\n')


def test_mail_body_shapes():
    assert mail_body(PLAIN).strip() == "hello there"
    assert mail_body(NO_TYPE).strip() == "plain body"
    assert mail_body(B64).strip() == "café ok"
    assert mail_body(QP).strip() == "café"
    assert mail_body(UNKNOWN) is None
    assert mail_body(IMAGE) is None
    assert mail_body(None) is None
    assert mail_body(TWO_PARTS).replace("\n", "") == "onetwo"
    assert mail_body(NESTED) == ""
    assert mail_body(FORWARDED) is None


def test_visible_text_rules():
    assert visible_text('<p>a<b>b</b></p><p>c &amp; d</p><script>x</script>') == "ab c & d"
    assert visible_text(None) == ""
    assert visible_text("<html><head><title>T</title><style>p{}</style></head><body>x<br>y&nbsp; z"
                        "<!-- c --></body></html>") == "T x y z"
    assert visible_text("mail <someone@example.org> here") == "mail here"
    assert visible_text("  plain\n\ttext ") == "plain text"


def test_labelled_mail_drops_missing_and_empty(spark):
    files = spark.createDataFrame([("a.eml", PLAIN), ("b.eml", NESTED), ("c.eml", IMAGE), ("d.eml", TWO_PARTS)],
                                  "file_name string, content binary")
    manifest = spark.createDataFrame([(0, "a.eml"), (0, "a.eml"), (1, "b.eml"), (1, "c.eml"), (1, "d.eml"),
                                      (0, "missing.eml")], "label int, file_name string")
    got = sorted(tuple(r) for r in mail.load_labelled_mail(manifest, files).collect())
    assert got == [(0.0, "a.eml", "hello there"), (0.0, "a.eml", "hello there"), (1.0, "d.eml", "onetwo")]


def test_archive_queries_agree(spark, sf_mid):
    bodies = {r.file_name: r.body for r in q.extract_mail_body(spark, sf_mid).collect()}
    texts = {r.file_name: r.text for r in q.html_to_text(spark, sf_mid).collect()}
    assert bodies.keys() == texts.keys()
    for name, body in bodies.items():
        assert texts[name] == visible_text(body)
    kept = {r.file_name for r in q.drop_empty_text(spark, sf_mid).collect()}
    assert kept == {n for n, t in texts.items() if t != ""}


def test_spam_classifier_beats_majority(spark, data_root):
    folder = f"{data_root}/sf0.1"
    result = classify.spam_detector_job(spark, folder)
    rows = result.result.collect()
    assert len({r.file_name for r in rows}) == len(rows)
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = max(sum(r.label == v for r in rows) for v in (0.0, 1.0)) / len(rows)
    assert acc > majority
    assert abs(result.reports["accuracy"].first().accuracy - acc) < 1e-12
