"""Care pathways against an exhaustive count."""

from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

from rulebatch.plans.pathways import care_pathways
from rulebatch.session import checkpoint_dir


def test_paths_as_counted_one_by_one(spark):
    # Made-up visits: (patient, day, speciality), day 0 being 1 January.
    runs = {(1, 0): "ABAC", (1, 400): "AB", (2, 0): "BACA", (3, 0): "CC", (4, 0): "A", (4, 300): "B", (5, 3): "ABC", (6, 0): "BBB"}
    visits, number = [], 0
    for (patient, day), steps in runs.items():
        for i, step in enumerate(steps):
            number += 1
            # Visits of one moment follow each other by id; 90 days between visits are no pause yet.
            moment = datetime(2024, 1, 1) + timedelta(days=day + 90 * (i // 2))
            visits.append((number, str(moment), patient, ord(step)))
    visits += [(100, "2024-01-01 00:00:00", 7, 65), (101, "2024-03-31 00:00:01", 7, 66)]
    atencion = spark.createDataFrame(visits, "ate_id long, t string, pac_run long, esp_id int").selectExpr(
        "ate_id", "CAST(t AS timestamp_ntz) AS fecha_atencion", "pac_run", "esp_id"
    )
    seen = {}
    treatments = [(patient, steps) for (patient, _), steps in runs.items() if len(steps) > 1]
    for i, (patient, steps) in enumerate(treatments):
        for n in range(2, len(steps) + 1):
            for path in combinations(steps, n):
                seen.setdefault(path, set()).add((i, patient))
    for share in (0.3, 0.01):
        want = {
            (">".join(str(ord(s)) for s in path), len(found), len({p for _, p in found}))
            for path, found in seen.items()
            if len(found) >= share * len(treatments)
        }
        assert {tuple(r) for r in care_pathways(atencion, share).collect()} == want
    assert care_pathways(atencion.limit(0)).count() == 0


def test_stores_no_more_than_the_visits(spark):
    # Made-up visits: 2,000 patients pass through the same six specialities, so each treatment has 57 paths.
    atencion = spark.range(12_000).selectExpr(
        "id AS ate_id",
        "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(CAST(id % 6 AS INT)) AS fecha_atencion",
        "id DIV 6 AS pac_run",
        "CAST(id % 6 AS INT) AS esp_id",
    )
    checkpoint_dir(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = sum(file.stat().st_size for file in folder.rglob("part-*"))
    paths = care_pathways(atencion).collect()
    stored = sum(file.stat().st_size for file in folder.rglob("part-*")) - before
    assert len(paths) == 57
    assert {(p.n_tratamientos, p.n_pacientes) for p in paths} == {(2000, 2000)}
    assert stored < 20 * 12_000
