"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and one
number whose bits say which rules failed. A policy is a set of rules under a version
name, that is, a mask: whether a document passes is one bitwise test, so policies can be
changed, compared and withdrawn without reading a text again. So can ablations: how many
documents each rule alone keeps out follows from the counts of the distinct failure masks.

All of it are built-in column functions. The work per document grows with its length
times the logarithm of its number of words, also if it repeats itself throughout.

Defined results: a null text counts as empty, which has no word and so is too short. The
ledger keeps all columns of the documents; its own replace those of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 3

#: Name and condition of every rule, in the order of their bits. Append only: stored
#: ledgers keep the bits they were written with.
RULES: tuple[tuple[str, str], ...] = (
    ("too_short", "n_words < 50"),
    ("repeats_itself", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("capital_letters", "2 * n_capitals > word_chars"),
)

#: Policies by version: the rules that a document must not fail.
POLICIES: dict[str, tuple[str, ...]] = {
    "1": ("too_short", "repeats_itself"),
    "2": ("too_short", "repeats_itself", "many_symbols", "repeated_lines", "word_length", "capital_letters"),
}
BASE, CURRENT = "1", "2"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words within windows of three words that occur at least twice.

    Equal windows are brought together by sorting their hashes along with their places.
    """

    def covered(places: Column) -> Column:
        """Places reached by windows that start at these ascending places."""
        steps = F.transform(
            places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        same = lambda one, other: F.coalesce(one["hash"] == other["hash"], F.lit(False))
        again = F.filter(
            windows, lambda w, i: same(w, F.get(windows, i + 1)) | ((i > 0) & same(w, F.get(windows, F.greatest(i - 1, F.lit(0)))))
        )
        return _let(F.sort_array(F.transform(again, lambda w: w["place"])), covered)

    def count(found: Column) -> Column:
        hashes = F.transform(
            F.slice(found, F.lit(1), F.greatest(F.size(found) - (WINDOW - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *(F.get(found, i + k) for k in range(1, WINDOW))),
        )
        placed = lambda h: F.transform(h, lambda value, i: F.struct(value.alias("hash"), i.alias("place")))
        return _let(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
                _let(F.sort_array(placed(h)), repeated)
            ),
        )

    return _let(words, count)


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with their measurements and ``failed``, the bits of the rules they fail."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = F.struct(
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
        _let(
            lines,
            lambda line: F.struct(
                F.size(line).cast("long").alias("n_lines"),
                (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
    )
    names = ["n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_capitals"]
    kept = [c for c in docs.columns if c not in (*names, "failed")]
    # One entry per document: the measurements are made once, whatever later steps use.
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.explode(F.array(measured)).alias("_measured"))
    parts = ["_measured.words.*", "_measured.lines.*", "_measured.n_symbols", "_measured.n_capitals"]
    flat = rows.select(*(F.col(f"`{c}`") for c in kept), *parts)
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return flat.withColumn("failed", failed.cast("long"))


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    places = {name: bit for bit, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in POLICIES[version])


def passes(failed: Column, version: str = CURRENT) -> Column:
    """Whether a document with these failure bits passes the policy."""
    return failed.bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: str = CURRENT) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that fail no other one.

    ``n_alone`` documents would come back if the rule were dropped from the policy. Only
    the distinct failure masks, at most one for each set of rules, are looked at one by one.
    """
    masks = ledger.groupBy("failed").count()
    within = F.col("failed").bitwiseAND(F.lit(policy_mask(version)))
    places = {name: bit for bit, (name, _) in enumerate(RULES)}
    rule = lambda name: F.struct(F.lit(name).alias("rule"), F.lit(1 << places[name]).cast("long").alias("bit"))
    rules = F.explode(F.array(*map(rule, POLICIES[version])))
    rows = masks.select("count", within.alias("within"), rules.alias("r")).select("count", "within", "r.*")
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return rows.groupBy("rule").agg(
        total(F.col("within").bitwiseAND(F.col("bit")) != 0).alias("n_failed"), total(F.col("within") == F.col("bit")).alias("n_alone")
    )


def rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of the current policy for every document."""
    ledger = rule_ledger(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    measurements = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(
        "doc_id", *measurements, (~passes(F.col("failed"), BASE)).alias("base_failed"), passes(F.col("failed")).alias("kept"), "failed"
    )
