"""Business rules as first-match ``CASE`` chains.

Each rule's constants live in a frozen dataclass whose defaults are the
operating values; a caller can pass other values without touching the plans.
Rules that classify a small code table (specialities, units, products) are
applied to that table before it is joined to the facts, so each rule runs
once per code rather than once per fact row.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.functions.numbers import int_div, rate


@dataclass(frozen=True)
class LoyaltyRules:
    """Points per block of credit amount, and the self-employed bonus tiers."""

    block: int = 100_000
    base_points: int = 1200
    bonus_type: str = "Trabajadores independientes"
    # Bonus per block: below the first limit, up to and including the second,
    # and above it. One rate applies to all blocks of a customer.
    lower_limit: int = 1_000_000
    upper_limit: int = 3_000_000
    lower_bonus: int = 100
    middle_bonus: int = 300
    upper_bonus: int = 550


def bonus_per_block(type_name: Column, amount: Column, rules: LoyaltyRules) -> Column:
    """Extra points per block: only for the bonus type, compared ignoring case."""
    tier = (
        F.when(amount < rules.lower_limit, F.lit(rules.lower_bonus))
        .when(amount <= rules.upper_limit, F.lit(rules.middle_bonus))
        .otherwise(F.lit(rules.upper_bonus))
    )
    is_bonus_type = F.upper(type_name) == F.lit(rules.bonus_type.upper())
    return F.when(is_bonus_type, tier).otherwise(F.lit(0)).cast("long")


def loyalty_points(amount: Column, bonus: Column, rules: LoyaltyRules) -> Column:
    blocks = int_div(amount, rules.block)
    return blocks * rules.base_points + blocks * bonus


@dataclass(frozen=True)
class DeferralRates:
    """Interest for deferred installments by a word in the product name.

    Each entry is (word, rate when one installment is deferred, rate
    otherwise); the first word found in the name, ignoring case, wins.
    """

    by_word: tuple[tuple[str, str, str], ...] = (
        ("hipotec", "0", "0.005"),
        ("consumo", "0.01", "0.01"),
        ("automo", "0.02", "0.02"),
    )
    default: str = "0"


def deferral_rate(product: Column, count: Column, rates: DeferralRates) -> Column:
    """``decimal(6,4)`` rate for a product name and a number of installments."""
    upper_name = F.upper(product)
    chain = None
    for word, single, several in rates.by_word:
        hit = upper_name.contains(word.upper())
        value = (
            rate(single)
            if single == several
            else F.when(count == 1, rate(single)).otherwise(rate(several))
        )
        chain = F.when(hit, value) if chain is None else chain.when(hit, value)
    return chain.otherwise(rate(rates.default))


@dataclass(frozen=True)
class FineRules:
    """Daily late-payment fine per speciality and the senior discount bands."""

    # Daily fine in pesos and the speciality names it applies to (compared in
    # upper case; accents and blanks must match).
    daily_fines: tuple[tuple[int, tuple[str, ...]], ...] = (
        (1200, ("Cirugía General", "Dermatología")),
        (1300, ("Ortopedia y Traumatología",)),
        (1700, ("Inmunología", "Otorrinolaringología")),
        (1900, ("Fisiatría", "Medicina Interna")),
        (1100, ("Medicina General",)),
        (2000, ("Psiquiatría Adultos",)),
        (2300, ("Cirugía Digestiva", "Reumatología")),
    )
    default_fine: int = 0
    # Senior discount: inclusive age bands and the percentage off the fine.
    discount_bands: tuple[tuple[int, int, str | None], ...] = (
        (65, 70, "2"),
        (71, 75, "5"),
        (76, 80, "8"),
        (81, 120, "10"),
    )

    def __post_init__(self):
        check_bands(self.discount_bands)


def check_bands(bands) -> None:
    """Refuse overlapping bands: a value in two bands has no single answer."""
    ordered = sorted(bands, key=lambda b: (b[0], b[1]))
    for (lo1, hi1, _), (lo2, hi2, _) in zip(ordered, ordered[1:]):
        if lo2 <= hi1:
            raise ValueError(f"bands {lo1}-{hi1} and {lo2}-{hi2} overlap")
    for lo, hi, _ in ordered:
        if lo > hi:
            raise ValueError(f"band {lo}-{hi} is empty")


def daily_fine(speciality: Column, rules: FineRules) -> Column:
    upper_name = F.upper(speciality)
    chain = None
    for amount, names in rules.daily_fines:
        hit = upper_name.isin([n.upper() for n in names])
        chain = F.when(hit, F.lit(amount)) if chain is None else chain.when(hit, F.lit(amount))
    return chain.otherwise(F.lit(rules.default_fine)).cast("long")


def discount_percent(age: Column, rules: FineRules) -> Column:
    """``decimal(5,2)`` percentage of the band holding ``age``; 0 outside all
    bands or for an unknown age. A band without a percentage gives NULL."""
    chain = None
    for lo, hi, pct in rules.discount_bands:
        value = F.lit(None) if pct is None else rate(pct, 5, 2)
        hit = age.between(lo, hi)
        chain = F.when(hit, value) if chain is None else chain.when(hit, value)
    return chain.otherwise(rate("0", 5, 2)).cast("decimal(5,2)")


@dataclass(frozen=True)
class PlacementRules:
    """Community-service placement by hospital unit and visit count."""

    primary_care: str = "Servicio de Atención Primaria de Urgencia (SAPU)"
    hospitals: str = "Hospitales del área de la Salud Pública"
    family_health: str = "Centros de Salud Familiar (CESFAM)"
    # Units always sent to primary care.
    primary_units: tuple[str, ...] = ("Atención Adulto", "Atención Ambulatoria")
    # Units sent to primary care up to this many visits, else to hospitals.
    threshold_units: tuple[str, ...] = (
        "Atención Urgencia",
        "Cirugía",
        "Cirugía Plástica",
        "Traumatología Adulto",
    )
    threshold_visits: int = 3
    family_units: tuple[str, ...] = ("Psiquiatría y Salud Mental",)
    email_domain: str = "@medicocktk.cl"


def placement(unit: Column, visits: Column, rules: PlacementRules) -> Column:
    upper_unit = F.upper(unit)

    def upper_list(names):
        return [n.upper() for n in names]

    return (
        F.when(upper_unit.isin(upper_list(rules.primary_units)), F.lit(rules.primary_care))
        .when(
            upper_unit.isin(upper_list(rules.threshold_units)),
            F.when(visits <= rules.threshold_visits, F.lit(rules.primary_care)).otherwise(
                F.lit(rules.hospitals)
            ),
        )
        .when(upper_unit.isin(upper_list(rules.family_units)), F.lit(rules.family_health))
        .otherwise(F.lit(rules.hospitals))
    )


def institutional_email(
    unit: Column, surname: Column, phone: Column, rules: PlacementRules
) -> Column:
    """Upper two letters of the unit, the surname's second- and third-to-last
    letters in lower case (the whole surname when it is one or two letters),
    the last seven phone digits ('0000000' without a phone, nothing when the
    number is shorter) and the domain."""
    n = F.length(surname)
    surname_part = F.lower(F.when(n >= 3, F.substring(surname, n - 2, F.lit(2))).otherwise(surname))
    phone_text = F.coalesce(phone.cast("string"), F.lit("0000000"))
    phone_part = F.when(F.length(phone_text) >= 7, F.substring(phone_text, -7, 7))
    return F.concat_ws(
        "",
        F.upper(F.substring(unit, 1, 2)),
        surname_part,
        phone_part,
        F.lit(rules.email_domain),
    )
