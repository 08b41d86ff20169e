"""Doctors and places of community service matched by the preferences of both.

Every doctor applies to the best place that would still take them; a full place keeps
those it prefers. Whoever a place once refused it never takes later, because it only
gets better applicants. So all that has to be remembered of a place is a limit: the rank
of the last doctor it takes. Each round sends all doctors to their best place within the
limits and lowers the limit of every place with too many, until none has. No doctor and
place would then rather have each other, and no such outcome is better for any doctor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.functions.rules import PlacementRules
from rulebatch.operators.positions import dense_positions
from rulebatch.plans.service import DEFAULT_YEAR, doctor_placement, top_visit_count, visit_counts


def service_candidates(medico: DataFrame, unidad: DataFrame, atencion: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Doctors below the top visit count, with the place that the rules ask for (``pedida``)."""
    top = top_visit_count(visit_counts(atencion, year))
    rows = doctor_placement(medico, unidad, atencion, year).where(F.col("total_aten") < top.scalar())
    return rows.select("med_run", F.col("total_aten").alias("total_aten_medicas"), F.col("destinacion").alias("pedida"))


def match_places(
    doctors: DataFrame, room: Mapping[str, int], order: Sequence[str], prefers_busy: frozenset[str] = frozenset({PlacementRules().hospitals})
) -> DataFrame:
    """Add each doctor's place as ``destinacion``, NULL without one.

    Doctors prefer ``pedida``, then the other places in this ``order``. The places in
    ``prefers_busy`` take doctors with many visits first, the others those with few;
    equally busy doctors come by ``med_run``. A round collects, for each place, counts of
    blocks of ranks and the ranks within one block: some multiples of the square root of
    the number of doctors.
    """
    by_run = F.col("med_run").asc()
    ranked = dense_positions(doctors, [F.col("total_aten_medicas").asc(), by_run], "_few")
    ranked = dense_positions(ranked, [F.col("total_aten_medicas").desc(), by_run], "_many")
    total = ranked.count()
    size = isqrt(total) + 1
    rank = {place: F.col("_many" if place in prefers_busy else "_few") for place in order}
    limits = {place: total for place in order}

    def best() -> DataFrame:
        takes = {place: rank[place] <= limits[place] for place in order}
        wanted = [F.when((F.col("pedida") == place) & takes[place], place) for place in order]
        return ranked.withColumn("destinacion", F.coalesce(*wanted, *[F.when(takes[place], place) for place in order]))

    def rank_of_place():
        return F.coalesce(*[F.when(F.col("destinacion") == place, rank[place]) for place in order])

    while True:
        chosen = best().where("destinacion IS NOT NULL").select("destinacion", rank_of_place().alias("rank"))
        blocks: dict[str, list] = {place: [] for place in order}
        for row in chosen.groupBy("destinacion", F.floor(F.col("rank") / size).alias("block")).count().collect():
            blocks[row.destinacion].append((row.block, row["count"]))
        last = {}  # place: block that holds its last doctor, and how many of the block it takes
        for place, counts in blocks.items():
            left = room[place]
            if sum(n for _, n in counts) <= left:
                continue
            for block, n in sorted(counts):
                if n > left:
                    last[place] = (block, left)
                    break
                left -= n
        if not last:
            return best().select(*doctors.columns, "destinacion")
        within = F.lit(False)
        for place, (block, _) in last.items():
            within = within | ((F.col("destinacion") == place) & (F.floor(F.col("rank") / size) == block))
        ranks: dict[str, list[int]] = {place: [] for place in last}
        for row in chosen.where(within).collect():
            ranks[row.destinacion].append(row.rank)
        for place, (_, taken) in last.items():
            limits[place] = sorted(ranks[place])[taken] - 1
