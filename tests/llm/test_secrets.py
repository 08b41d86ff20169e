"""Secret scan against Python's regular expressions; all credentials here are made up."""

import hashlib
import random
import re
import string

from rulebatch.llm.secrets import find_secrets, redact, secret_report

ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans)


def invented(rng):
    """Made-up text with made-up secrets of all forms, some too short to count."""
    pieces = ["the café 🙂 ", "password", "Secret", "api_key", "APIKEY", "token", ": ", " = ", "='", '"', "\n", "AKIA", "é"]
    signs = [string.hexdigits.lower()[:16], string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/_.=-"]
    out = []
    for _ in range(rng.randrange(40)):
        if rng.random() < 0.6:
            out.append(rng.choice(pieces))
        else:
            out.append("".join(rng.choices(rng.choice(signs), k=rng.choice([3, 11, 12, 14, 15, 16, 40]))))
    return "".join(out)


def test_known_forms_and_redaction(spark):
    rng = random.Random(5)
    texts = [None, "", "token=secret: token: abcdefghijklmnop", "AKIA" + "X" * 13, "AKIA" + "X" * 14]
    texts += [invented(rng) for _ in range(300)] + [" ".join(["0123456789abcdef"] * 3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, body string, secrets string")
    rows = redact(find_secrets(docs, "body"), "body").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id] or ""
        spans = [tuple(s) for s in row.secrets]
        assert [s for s in spans if s[1] < 3] == base_spans(text), text
        hidden = set()
        for start, _, _, end in spans:
            hidden |= set(range(start, end))
        assert (row.body or "").replace("[secret]", "") == "".join(c for i, c in enumerate(text) if i not in hidden)


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(6)
    key = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    words = ["section", "Table", "of", "contents", "chapter", "2024", "page", "intro", "draft"]
    slug = lambda: "-".join(rng.choices(words, k=6))
    rows = [(i, f"see {slug()} or {string.ascii_letters} and {'nine' * 9}", 0) for i in range(2000)]
    rows += [(i, f"see {slug()} then {key(40)} there", 1) for i in range(2000, 2100)]
    found = find_secrets(spark.createDataFrame(rows, "id long, text string, planted int")).collect()
    ordinary = [s for r in found if not r.planted for s in r.secrets]
    assert sum(s.kind == "random" for s in ordinary) <= 2
    hits = [r for r in found if r.planted and any(s.kind == "random" and s.end - s.start == 40 for s in r.secrets)]
    assert len(hits) >= 95


def test_random_strings_of_one_kind_of_character(spark):
    """Made-up keys of digits or letters of one case, among long words and numbers in sequence."""
    rng = random.Random(9)
    words = ["anti", "inter", "nation", "able", "ment", "over", "under", "stand", "ization", "counter", "part", "al", "ly"]
    long_word = lambda: "".join(rng.choices(words, k=9))
    ordinary = [long_word() for _ in range(300)] + [long_word().upper() for _ in range(300)] + ["0123456789" * 4, "1" * 40]
    rows = [(-1, f"a {text} b") for text in ordinary]
    forms = [(string.digits, 40), (string.ascii_lowercase, 40), (string.ascii_uppercase, 40), (string.ascii_lowercase, 80)]
    for kind, (signs, length) in enumerate(forms):
        rows += [(kind, "a " + "".join(rng.choices(signs, k=length)) + " b") for _ in range(100)]
    found = find_secrets(spark.createDataFrame(rows, "kind int, text string")).collect()
    count = lambda kind, *names: sum(any(s.kind in names for s in r.secrets) for r in found if r.kind == kind)
    assert count(-1, "random") <= 6
    assert count(0, "hex", "random") == 100  # digits are hexadecimal, too
    # Forty letters of one case say little about how they were made, eighty say enough.
    assert min(count(1, "random"), count(2, "random")) >= 50 and count(3, "random") >= 95


def test_a_very_long_string(spark):
    rng = random.Random(10)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=4 * 10**6))
    row = find_secrets(spark.createDataFrame([(key,)], "text string"), keep_text=False).first()
    assert [(s.kind, s.start, s.end) for s in row.secrets] == [("random", 0, len(key))]


def test_report_and_empty_table(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, ""] + [invented(rng) for _ in range(50)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in secret_report(spark, str(tmp_path)).collect():
        spans = base_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
    assert find_secrets(spark.createDataFrame([], "text string")).count() == 0
