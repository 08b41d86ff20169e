"""Finding secrets in texts: known forms, and strings that look random.

Known forms are assignments to a secret-like name, access key ids and long
hexadecimal runs. Secrets of other forms are found by a battery of randomness
tests on every long unbroken string:

* its alphabet is inferred (hexadecimal, letters and digits, base64 and so on);
* a chi-squared test compares its letter counts with those of ordinary strings,
  which use their alphabet unevenly;
* a runs test counts the changes between lower case, upper case and digits, which are
  rare in ordinary strings, or in letters of one case those between vowels and
  consonants, which are rarer in random ones; digits alone have no such classes;
* a serial-correlation test turns down sequences, such as a listed alphabet.

The tests give each string a p-value: how likely an ordinary string looks this
random. Millions of strings are tested, so the level is set by false-discovery
control (Benjamini and Hochberg) over all strings of the table, apart for each
band of lengths, since short strings offer little evidence.

Everything is done by SQL functions on the rows as they lie; only counts by
length band and p-value, a table of fixed size, are brought together.

Positions are code points, ends exclusive. Defined results: a null or empty text
has no secret; repeated rows are each reported, and count in the levels as often
as they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.llm.storage import stored

#: Share of false finds allowed among the strings reported as random.
FALSE_SHARE = 0.01
#: Known forms, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Character forms of a string and the size of their alphabet, the narrowest first.
_ALPHABETS = (
    (r"^[0-9]+$", 10), (r"^([0-9a-f]+|[0-9A-F]+)$", 16), (r"^([a-z]+|[A-Z]+)$", 26), (r"^[A-Z2-7]+$", 32), (r"^([a-z0-9]+|[A-Z0-9]+)$", 36),
    (r"^[A-Za-z0-9]+$", 62), (r".", 64),
)
#: Ordinary strings: excess of the chi-squared statistic for each character, and
#: the share of neighbouring characters of different classes.
_UNEVEN, _CHANGES = 0.7, 0.12
#: Long ordinary numbers (padded, round, dates) repeat few digits.
_UNEVEN_DIGITS = 2.0
#: Ordinary words: share of neighbouring letters of which one is a vowel and one is not.
_SYLLABLES = 0.68
_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Characters of a string that are looked at one by one at a time.
_PIECE = 4096
#: Correlation of neighbours from which a string is a sequence: standard deviations, and at least so much.
_MOST_CORRELATED, _CORRELATED = 3.0, 0.05
_BLOCK = 256
_GRID = 4  # steps of the p-value grid for each power of ten
_TOP = 60 * _GRID


def running(items: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``zero`` and every partial result of folding ``step`` over ``items``.

    Works in blocks, so that the cost stays in proportion to the number of items.
    """

    def block(done: Column, number: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        own = F.slice(items, number * _BLOCK + 1, F.lit(_BLOCK))
        states = F.aggregate(own, F.array(last), lambda a, x: F.concat(a, F.array(step(F.element_at(a, -1), x))))
        return F.concat(done, F.array(F.slice(states, 2, _BLOCK + 1)))

    blocks = F.sequence(F.lit(0), ((F.size(items) - 1) / _BLOCK).cast("int"))
    start = F.array(F.array(zero))
    return F.when(F.size(items) > 0, F.flatten(F.aggregate(blocks, start, block))).otherwise(F.array(zero))


def _spans(lengths: Column, gaps: Column) -> Column:
    """Start and end of each match from the lengths of matches and of what lies between."""
    steps = F.zip_with(lengths, F.slice(gaps, F.lit(1), F.size(lengths)), lambda a, b: a + b)
    ends = F.slice(running(steps, F.lit(0), lambda at, x: at + x), F.lit(2), F.greatest(F.size(lengths), F.lit(1)))
    return F.when(
        F.size(lengths) > 0,
        F.zip_with(ends, lengths, lambda end, n: F.struct((end - n).alias("start"), end.alias("end"))),
    )


def _code_sums(s: Column) -> Column:
    """Sums of the character codes, their squares and the products of neighbours.

    A string is cut into pieces, so its length costs time but no memory.
    """

    def add(total: Column, piece: Column) -> Column:
        codes = F.transform(F.split(piece.cast("string"), ""), lambda c: F.ascii(c).cast("double"))
        return F.aggregate(
            codes,
            total,
            lambda t, x: F.struct(
                (t["codes"] + x).alias("codes"),
                (t["squares"] + x * x).alias("squares"),
                (t["products"] + t["last"] * x).alias("products"),
                x.alias("last"),
            ),
        )

    zero = F.struct(*[F.lit(0.0).alias(name) for name in ("codes", "squares", "products", "last")])
    # Within bytes a piece is found at once; within a text it would be counted off from the start.
    folded = F.transform(
        F.array(s.cast("binary")),
        lambda raw: F.aggregate(
            F.sequence(F.lit(0), F.floor((F.length(raw) - 1) / _PIECE).cast("int")),
            zero,
            lambda total, i: add(total, F.substring(raw, i * _PIECE + 1, F.lit(_PIECE))),
        ),
    )
    return folded[0]


def _evidence(s: Column) -> Column:
    """How unlike ordinary strings ``s`` is: minus the logarithm of its p-value, on the grid."""
    n = F.length(s).cast("double")
    size = F.lit(None).cast("int")
    for form, letters in reversed(_ALPHABETS):
        size = F.when(s.rlike(form), F.lit(letters)).otherwise(size)
    classes = F.regexp_replace(s, "[+/_-]+", "")  # signs often join ordinary words
    for form, mark in (("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "1")):
        classes = F.regexp_replace(classes, form, mark)
    changes = F.length(classes) - 1
    expected = (n - 1) * _CHANGES
    by_runs = (changes - expected) / F.sqrt(expected * (1 - _CHANGES))
    sounds = F.regexp_replace(F.regexp_replace(F.lower(s), "[aeiouy]+", "1"), "[b-df-hj-np-tv-xz]+", "2")
    syllables = (n - 1) * _SYLLABLES
    by_sounds = (syllables - F.length(sounds) + 1) / F.sqrt(syllables * (1 - _SYLLABLES))
    by_runs = F.when(s.rlike("^([a-z]+|[A-Z]+)$"), by_sounds).otherwise(by_runs)
    digits = s.rlike("^[0-9]+$")

    squares = F.aggregate(
        F.filter(F.array(*map(F.lit, _SIGNS)), lambda c: F.contains(s, c)),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2)),
    )
    chi = squares * size / n - n
    uneven = F.when(digits, _UNEVEN_DIGITS).otherwise(_UNEVEN)
    mean = size - 1 + n * uneven
    by_counts = (mean - chi) / F.sqrt(2 * (size - 1 + 2 * n * uneven))

    sums = _code_sums(s)
    centre = sums["codes"] / n
    power = sums["squares"] - n * centre * centre
    inner = 2 * sums["codes"] - F.ascii(s) - sums["last"]  # the first and the last have one neighbour
    along = sums["products"] - centre * inner + (n - 1) * centre * centre
    correlated = F.abs(along) > power * F.greatest(_MOST_CORRELATED / F.sqrt(n), F.lit(_CORRELATED))

    z = F.when(digits, by_counts).otherwise((by_runs + by_counts) / F.sqrt(F.lit(2.0)))
    # Upper tail of the normal distribution, after Boerjesson and Sundberg.
    tail = z * z / 2 + F.log(2.5066283 * (0.661 * z + 0.339 * F.sqrt(z * z + 5.51)))
    step = F.least(F.floor(tail / F.log(F.lit(10.0)) * _GRID), F.lit(_TOP)).cast("int")
    return F.when((~digits & (by_runs <= 0)) | (z <= 0) | correlated, 0).otherwise(step)


def _band(length: Column) -> Column:
    """Lengths of 20 to 31 characters are band 4, the next are bands by powers of two."""
    return F.least(F.floor(F.log2(length)), F.lit(10)).cast("int")


def _levels(rows: DataFrame, false_share: float) -> dict[int, int]:
    """For each length band, the least evidence that keeps the share of false finds."""
    found = F.explode("_random").alias("r")
    counts = rows.select(found).groupBy(_band(F.col("r.end") - F.col("r.start")).alias("band"), "r.step").count()
    by_band: dict[int, dict[int, int]] = {}
    for row in counts.collect():
        by_band.setdefault(row.band, {})[row.step] = row["count"]
    levels = {}
    for band, steps in by_band.items():
        tested, reported = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            reported += steps[step]
            if step and tested * 10 ** (-step / _GRID) <= false_share * reported:
                levels[band] = step
    return levels


def find_secrets(
    docs: DataFrame, text_col: str = "text", false_share: float = FALSE_SHARE, keep_text: bool = True
) -> DataFrame:
    """Add ``secrets``: structs of start, rank, kind and end, in order of start and kind.

    ``rank`` is the place of the kind in ``KINDS``. A random string that touches a
    secret of a known form is not listed again. The rows are stored once between
    the two steps, without their texts unless ``keep_text``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    patterns = {"assign": _ASSIGN, "access": _ACCESS, "hex": _HEX, "random": _CANDIDATE}
    kept = docs.drop("secrets").columns
    columns = []
    for kind, pattern in patterns.items():
        columns.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"_{kind}_found"))
        columns.append(F.transform(F.split(text, pattern, -1), F.length).alias(f"_{kind}_gaps"))
    columns.append(F.transform(F.regexp_extract_all(text, F.lit(_ASSIGN), F.lit(1)), F.length).alias("_values"))
    matches = docs.drop("secrets").select(*kept, *columns)
    spans = {k: _spans(F.transform(f"_{k}_found", F.length), F.col(f"_{k}_gaps")) for k in patterns}
    located = matches.select(*kept, "_values", "_random_found", *[v.alias(f"_{k}") for k, v in spans.items()])

    def known(kind: str, rank: int, keep: Column) -> Column:
        rows = F.transform(
            keep,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
            ),
        )
        return F.coalesce(rows, F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>"))

    long_values = F.filter(F.col("_assign"), lambda s, i: F.get("_values", i) >= 12)
    base = F.array_sort(
        F.concat(known("assign", 0, long_values), known("access", 1, F.col("_access")), known("hex", 2, F.col("_hex")))
    )
    tested = F.zip_with(
        F.col("_random"),
        F.transform("_random_found", _evidence),
        lambda s, step: F.struct(s["start"].alias("start"), s["end"].alias("end"), step.alias("step")),
    )
    kept = [c for c in kept if keep_text or c != text_col]
    rows = stored(located.select(*kept, base.alias("_base"), tested.alias("_random")))
    levels = _levels(rows, false_share)
    level = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]) if levels else None
    if level is None:
        return rows.withColumn("secrets", F.col("_base")).drop("_base", "_random")
    strange = F.filter(
        "_random",
        lambda s: (s["step"] >= F.coalesce(F.try_element_at(level, _band(s["end"] - s["start"])), F.lit(_TOP + 1)))
        & ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    secrets = F.array_sort(F.concat("_base", known("random", 3, strange)))
    return rows.withColumn("secrets", secrets).drop("_base", "_random")


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every span in ``secrets`` by ``mask``; overlapping spans become one."""
    ends = running(F.col("secrets"), F.lit(0), lambda end, s: F.greatest(end, s["end"]))
    marked = docs.withColumn("_ends", ends)
    before = F.filter(
        F.zip_with("secrets", F.slice("_ends", F.lit(1), F.size("secrets")), lambda s, end: F.struct(s["start"].alias("to"), end.alias("from"))),
        lambda gap: gap["to"] >= gap["from"],
    )
    text = F.col(text_col)
    parts = F.transform(before, lambda gap: F.substring(text, gap["from"] + 1, gap["to"] - gap["from"]))
    rest = F.substring(text, F.element_at("_ends", -1) + 1, F.length(text))
    clean = F.array_join(F.concat(parts, F.array(rest)), mask)
    return marked.withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("_ends")


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts of the known forms and all places."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, keep_text=False)
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
