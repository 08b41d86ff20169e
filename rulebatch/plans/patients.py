"""Finding a patient's file despite typing errors.

An admission and a file each have three texts: id number, name and birth date. They may
be the same person if at most two characters in all three have to be typed differently.

Comparing every admission with every file is out of the question, so both sides get keys
that such a pair must share. With two errors, either a text is free of them and the rest
of the key allows for one, or two texts are free of them:

* the id number as typed;
* name and birth date;
* the id number with one digit left out (or none), along with the name or the birth date.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = ["numero", "nombre", "nacido"]
MOST_ERRORS = 2
#: Accented letters of names and the plain letters they count as.
ACCENTED = "áéíóúüñàèìòùäëïöâêîôûãõåçý"
PLAIN = "aeiouunaeiouaeioaeiouaoacy"


class Matches(NamedTuple):
    matches: DataFrame
    review: DataFrame


def file_texts(paciente: DataFrame) -> DataFrame:
    """The three texts of every patient file, as typed."""
    return paciente.select(
        "pac_run",
        F.col("pac_run").cast("string").alias("numero"),
        F.concat(F.trim("pnombre"), F.lit(" "), F.trim("apaterno")).alias("nombre"),
        F.coalesce(F.date_format("fecha_nacimiento", "yyyyMMdd"), F.lit("")).alias("nacido"),
    )


def plain_name(name: Column) -> Column:
    return F.translate(F.lower(name), ACCENTED, PLAIN)


def _keys() -> Column:
    """64-bit keys, of which two rows within two errors share at least one."""
    number, name, born = (F.col(c) for c in TEXTS)
    shorter = F.transform(
        F.sequence(F.lit(0), F.length(number)),
        lambda i: F.when(i == 0, number).otherwise(
            F.concat(F.substring(number, F.lit(1), i - 1), F.substring(number, i + 1, F.length(number)))
        ),
    )
    exact = F.array(F.xxhash64(F.lit("number"), number), F.xxhash64(F.lit("rest"), name, born))

    def with_shorter(tag: str, text: Column) -> Column:
        return F.transform(shorter, lambda n: F.xxhash64(F.lit(tag), n, text))

    return F.array_distinct(F.concat(exact, with_shorter("name", name), with_shorter("born", born)))


def match_files(admissions: DataFrame, files: DataFrame) -> Matches:
    """The nearest file of each admission, if it is unique, and the admissions to review.

    ``admissions`` has ``ingreso`` and the three texts, ``files`` has ``pac_run`` and them. A
    missing text counts as empty. ``matches`` has one row per admission: the least number of
    errors (NULL above two), how many files have it, and the file if there is just one.
    """
    texts = [F.coalesce(plain_name(F.col(c)) if c == "nombre" else F.col(c), F.lit("")).alias(c) for c in TEXTS]
    asked, known = admissions.select("ingreso", *texts), files.select("pac_run", *texts)
    pairs = (
        asked.select("ingreso", F.explode(_keys()).alias("key"))
        .join(known.select("pac_run", F.explode(_keys()).alias("key")), "key")
        .select("ingreso", "pac_run")
        .distinct()
    )
    found = known.select("pac_run", *[F.col(c).alias(f"{c}_ficha") for c in TEXTS])
    errors = sum((F.levenshtein(F.col(c), F.col(f"{c}_ficha")) for c in TEXTS), F.lit(0))
    compared = pairs.join(asked, "ingreso").join(found, "pac_run").select("ingreso", "pac_run", errors.alias("distancia"))
    by_distance = compared.where(F.col("distancia") <= MOST_ERRORS).groupBy("ingreso", "distancia").agg(
        F.count("*").alias("n_fichas"), F.min("pac_run").alias("pac_run")
    )
    nearest = by_distance.groupBy("ingreso").agg(F.min(F.struct("distancia", "n_fichas", "pac_run")).alias("best"))
    matches = asked.select("ingreso").join(nearest, "ingreso", "left").select(
        "ingreso",
        "best.distancia",
        F.coalesce("best.n_fichas", F.lit(0)).cast("long").alias("n_fichas"),
        F.when(F.col("best.n_fichas") == 1, F.col("best.pac_run")).alias("pac_run"),
    )
    return Matches(matches, matches.where("pac_run IS NULL").drop("pac_run"))
