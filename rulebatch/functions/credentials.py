"""Username and initial password derivation for employees.

The values are rebuilt from personal data; they reproduce an existing
derivation and are not meant as secure credentials.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulebatch.functions.text import first_chars, substr_from_end


@dataclass(frozen=True)
class CredentialRules:
    first_id: int = 100
    last_id: int = 320
    # Below this many years of service the username gets a suffix.
    senior_years: int = 10
    junior_suffix: str = "X"
    # Marital status values (compared case-sensitively) choosing the surname letters.
    first_two: tuple[str, ...] = ("CASADO", "ACUERDO")
    first_and_last: tuple[str, ...] = ("SOLTERO", "DIVORCIADO")
    third_and_second_last: tuple[str, ...] = ("VIUDO",)


def surname_letters(status: Column, surname: Column, rules: CredentialRules) -> Column:
    """Two lower-case surname letters picked by marital status; anything else,
    a missing status included, takes the last two. A pick that starts before
    the first letter is empty."""
    picked = (
        F.when(status.isin(list(rules.first_two)), first_chars(surname, 2))
        .when(
            status.isin(list(rules.first_and_last)),
            F.concat_ws("", first_chars(surname, 1), substr_from_end(surname, 1, 1)),
        )
        .when(status.isin(list(rules.third_and_second_last)), substr_from_end(surname, 3, 2))
        .otherwise(substr_from_end(surname, 2, 2))
    )
    return F.coalesce(F.lower(picked), F.lit(""))


def username(
    status: Column,
    name: Column,
    salary: Column,
    check: Column,
    years: Column,
    rules: CredentialRules,
) -> Column:
    return F.concat_ws(
        "",
        F.lower(first_chars(status, 1)),
        F.lower(first_chars(name, 3)),
        F.length(name).cast("string"),
        F.lit("*"),
        (salary % 10).cast("string"),
        check,
        years.cast("string"),
        F.when(years < rules.senior_years, F.lit(rules.junior_suffix)),
    )


def initial_password(
    run: Column,
    birth: Column,
    salary: Column,
    letters: Column,
    emp_id: Column,
    period: Column,
) -> Column:
    return F.concat_ws(
        "",
        F.substring(run.cast("string"), 3, 1),
        (F.year(birth) + 2).cast("string"),
        F.lpad(((salary - 1) % 1000).cast("string"), 3, "0"),
        letters,
        emp_id.cast("string"),
        period,
    )
