"""Loyalty points for bank customers.

A customer earns points for every 100,000 pesos of credit granted in the
previous calendar year (1 January 00:00 through 31 December 00:00): 1,200 base
points per block, plus a bonus per block for self-employed customers whose
rate depends on the year's total. The job scores every customer whose type is
known; customers without a known type are reported as rejects.

Plan shape: the credits of the year are filtered at the scan and summed per
customer first (one row per customer leaves each map task), then left-joined
to the customers, which are inner-joined to the small type table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import (
    in_previous_year,
    in_year_to_last_midnight,
    in_years,
)
from rulebatch.functions.rules import LoyaltyRules, bonus_per_block, loyalty_points
from rulebatch.functions.text import full_name, national_id
from rulebatch.operators.relational import with_match_flag
from rulebatch.sources.tables import Tables

DEFAULT_AS_OF = date(2025, 7, 1)
POINTS_COLUMNS = [
    "nro_cliente",
    "run_cliente",
    "nombre_cliente",
    "tipo_cliente",
    "monto_solic_creditos",
    "monto_pesos_todosuma",
]


def credit_amount_previous_year(
    cliente: DataFrame, credito_cliente: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Every customer with the previous year's credit total (0 if none) and the
    number of credits, NULL amounts included in the count."""
    amounts = previous_year_totals(credito_cliente, as_of)
    return (
        cliente.select("nro_cliente")
        .join(amounts, "nro_cliente", "left")
        .select(
            "nro_cliente",
            F.coalesce("monto", F.lit(0)).cast("long").alias("monto"),
            F.coalesce("n_creditos", F.lit(0)).cast("long").alias("n_creditos"),
        )
    )


def previous_year_totals(credito_cliente: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``nro_cliente, monto, n_creditos`` for customers with credits last year."""
    return (
        credito_cliente.where(in_previous_year(F.col("fecha_otorga_cred"), as_of))
        .groupBy("nro_cliente")
        .agg(
            F.sum("monto_solicitado").alias("monto"),
            F.count(F.lit(1)).alias("n_creditos"),
        )
    )


def customers_with_type(cliente: DataFrame, tipo_cliente: DataFrame) -> DataFrame:
    """Customers whose type code is in the type table, with the type name."""
    return cliente.join(tipo_cliente, "cod_tipo_cliente", "inner")


def score(customers: DataFrame, amounts: DataFrame, rules: LoyaltyRules) -> DataFrame:
    """Points rows for ``customers`` (with type names) and their yearly totals."""
    joined = customers.join(amounts.select("nro_cliente", "monto"), "nro_cliente", "left")
    amount = F.coalesce(F.col("monto"), F.lit(0)).cast("long")
    bonus = bonus_per_block(F.col("nombre_tipo_cliente"), amount, rules)
    return joined.select(
        "nro_cliente",
        national_id(F.col("numrun"), F.col("dvrun")).alias("run_cliente"),
        full_name(
            F.col("pnombre"), F.col("snombre"), F.col("appaterno"), F.col("apmaterno"),
            trim_end=True,
        ).alias("nombre_cliente"),
        F.col("nombre_tipo_cliente").alias("tipo_cliente"),
        amount.alias("monto_solic_creditos"),
        loyalty_points(amount, bonus, rules).cast("long").alias("monto_pesos_todosuma"),
    )


def loyalty_points_table(
    cliente: DataFrame,
    tipo_cliente: DataFrame,
    credito_cliente: DataFrame,
    as_of=DEFAULT_AS_OF,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """One points row per customer with a known type."""
    return score(
        customers_with_type(cliente, tipo_cliente),
        previous_year_totals(credito_cliente, as_of),
        rules,
    )


def self_employed_bonus(
    cliente: DataFrame,
    tipo_cliente: DataFrame,
    credito_cliente: DataFrame,
    as_of=DEFAULT_AS_OF,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Bonus points per block each customer gets, with the amount deciding it."""
    joined = customers_with_type(cliente, tipo_cliente).join(
        previous_year_totals(credito_cliente, as_of).select("nro_cliente", "monto"),
        "nro_cliente",
        "left",
    )
    amount = F.coalesce(F.col("monto"), F.lit(0)).cast("long")
    return joined.select(
        "nro_cliente",
        F.col("nombre_tipo_cliente").alias("tipo_cliente"),
        amount.alias("monto"),
        bonus_per_block(F.col("nombre_tipo_cliente"), amount, rules).alias("extra"),
    )


def repeat_borrowers(credito_cliente: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Credits granted last year per borrower, and whether there was more than one."""
    return (
        previous_year_totals(credito_cliente, as_of)
        .select("nro_cliente", "n_creditos")
        .withColumn("repetido", F.col("n_creditos") > 1)
    )


def points_by_type(points: DataFrame) -> DataFrame:
    """Customers, customers with credit, amounts and points per type name."""
    return points.groupBy("tipo_cliente").agg(
        F.count(F.lit(1)).alias("n_clientes"),
        F.count_if(F.col("monto_solic_creditos") > 0).alias("n_con_credito"),
        F.sum("monto_solic_creditos").cast("long").alias("monto_total"),
        F.sum("monto_pesos_todosuma").cast("long").alias("puntos_total"),
    )


def point_rejects(cliente: DataFrame, tipo_cliente: DataFrame) -> DataFrame:
    """Customers the points job cannot score: type missing or unknown."""
    unknown = cliente.join(tipo_cliente.select("cod_tipo_cliente"), "cod_tipo_cliente", "left_anti")
    return unknown.select(
        "nro_cliente",
        national_id(F.col("numrun"), F.col("dvrun")).alias("run_cliente"),
        "cod_tipo_cliente",
        F.when(F.col("cod_tipo_cliente").isNull(), F.lit("tipo_nulo"))
        .otherwise(F.lit("tipo_desconocido"))
        .alias("motivo"),
    )


def customer_directory(cliente: DataFrame, tipo_cliente: DataFrame) -> DataFrame:
    """Every customer with composed id, trimmed full name and type name."""
    return cliente.join(tipo_cliente, "cod_tipo_cliente", "left").select(
        "nro_cliente",
        national_id(F.col("numrun"), F.col("dvrun")).alias("run_cliente"),
        full_name(
            F.col("pnombre"), F.col("snombre"), F.col("appaterno"), F.col("apmaterno"),
            trim_end=True,
        ).alias("nombre_cliente"),
        F.col("nombre_tipo_cliente").alias("tipo_cliente"),
    )


def points_history(
    cliente: DataFrame,
    tipo_cliente: DataFrame,
    credito_cliente: DataFrame,
    first_year: int = 2020,
    last_year: int = 2024,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """The points job for every reporting year in one pass over the credits.

    Each credit belongs to the year of its grant unless it was granted on
    31 December after 00:00; yearly totals come from one grouped aggregate,
    and every customer gets one row per year (generated, not cross-joined).
    """
    credits = credito_cliente.where(
        in_years(F.col("fecha_otorga_cred"), first_year, last_year)
        & in_year_to_last_midnight(F.col("fecha_otorga_cred"))
    )
    totals = credits.groupBy("nro_cliente", F.year("fecha_otorga_cred").alias("anno")).agg(
        F.sum("monto_solicitado").alias("monto")
    )
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    customers = customers_with_type(cliente, tipo_cliente).select(
        "nro_cliente", "nombre_tipo_cliente", F.explode(years).alias("anno")
    )
    joined = customers.join(totals, ["nro_cliente", "anno"], "left")
    amount = F.coalesce(F.col("monto"), F.lit(0)).cast("long")
    bonus = bonus_per_block(F.col("nombre_tipo_cliente"), amount, rules)
    return joined.select(
        "nro_cliente",
        F.col("anno").cast("int").alias("anno"),
        amount.alias("monto_solic_creditos"),
        loyalty_points(amount, bonus, rules).cast("long").alias("monto_pesos_todosuma"),
    )


def points_for_requests(
    requests: DataFrame,
    cliente: DataFrame,
    tipo_cliente: DataFrame,
    credito_cliente: DataFrame,
    as_of=DEFAULT_AS_OF,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Points for customers requested by national id text (``run_cliente``).

    A request matches customers of known type whose ``numrun-dvrun`` equals it
    exactly. One match is scored (``estado`` 'ok'); none ('not_found') or
    several ('ambiguous') are reported with NULL results, so one bad request
    neither stops the batch nor disappears. Only matched customers' credits
    are summed.
    """
    wanted = requests.select("run_cliente").dropDuplicates()
    candidates = customers_with_type(cliente, tipo_cliente).withColumn(
        "run_cliente", national_id(F.col("numrun"), F.col("dvrun"))
    )
    matches = wanted.join(candidates.select("run_cliente", "nro_cliente"), "run_cliente", "left")
    status = matches.groupBy("run_cliente").agg(
        F.count("nro_cliente").alias("_n"), F.min("nro_cliente").alias("_cliente")
    )
    status = status.select(
        "run_cliente",
        F.when(F.col("_n") == 1, F.lit("ok"))
        .when(F.col("_n") == 0, F.lit("not_found"))
        .otherwise(F.lit("ambiguous"))
        .alias("estado"),
        F.when(F.col("_n") == 1, F.col("_cliente")).alias("nro_cliente"),
    )
    accepted = status.where(F.col("estado") == "ok").select("nro_cliente")
    scored = score(
        candidates.drop("run_cliente").join(accepted, "nro_cliente", "left_semi"),
        previous_year_totals(credito_cliente.join(accepted, "nro_cliente", "left_semi"), as_of),
        rules,
    ).select("nro_cliente", "monto_pesos_todosuma")
    return status.join(scored, "nro_cliente", "left").select(
        "run_cliente", "estado", "nro_cliente", "monto_pesos_todosuma"
    )


def point_request_rejects(requests: DataFrame, cliente: DataFrame, tipo_cliente: DataFrame) -> DataFrame:
    """Requests by national id text (``run_cliente``) that can't be scored.

    'not_found': nobody has the id; 'unknown_type': only customers of unknown type
    have it; 'ambiguous': several of known type do. ``n_clientes`` counts all who do.
    """
    people = with_match_flag(cliente, "cod_tipo_cliente", tipo_cliente, "cod_tipo_cliente", "_known").select(
        national_id(F.col("numrun"), F.col("dvrun")).alias("run_cliente"), "_known"
    )
    found = (
        requests.select("run_cliente")
        .dropDuplicates()
        .join(people, "run_cliente", "left")
        .groupBy("run_cliente")
        .agg(F.count("_known").alias("n_clientes"), F.count_if("_known").alias("_scorable"))
    )
    reason = (
        F.when(F.col("n_clientes") == 0, F.lit("not_found"))
        .when(F.col("_scorable") == 0, F.lit("unknown_type"))
        .otherwise(F.lit("ambiguous"))
    )
    return found.where("_scorable != 1").select("run_cliente", reason.alias("motivo"), "n_clientes")


# -- entry points over stored tables ---------------------------------------


def run_loyalty_points(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return loyalty_points_table(t.cliente, t.tipo_cliente, t.credito_cliente, as_of)


def run_loyalty_points_by_type(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return points_by_type(run_loyalty_points(spark, root, as_of))


def run_credit_amount_previous_year(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    t = Tables(spark, root)
    return credit_amount_previous_year(t.cliente, t.credito_cliente, as_of)


def run_self_employed_bonus_rate(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    t = Tables(spark, root)
    return self_employed_bonus(t.cliente, t.tipo_cliente, t.credito_cliente, as_of)


def run_repeat_borrowers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return repeat_borrowers(Tables(spark, root).credito_cliente, as_of)


def run_loyalty_point_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return point_rejects(t.cliente, t.tipo_cliente)


def run_customer_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_directory(t.cliente, t.tipo_cliente)


def run_loyalty_points_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return points_history(t.cliente, t.tipo_cliente, t.credito_cliente)
