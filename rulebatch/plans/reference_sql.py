"""SQL statements that state what some reports return, for checking them.

Each statement is plain SQL over the input tables (registered as views under
their own names): either a ``sql/<name>.sql`` file beside the plans or a
``<NAME>_SQL`` constant in one of the ``*_sql`` modules here. The test suite
runs them on an independent engine and compares the rows with the Spark
plans.
"""

from __future__ import annotations

import importlib
from importlib import resources

_CONSTANT_MODULES = ("rulebatch.plans.clinic_sql", "rulebatch.plans.staff_sql")


def load_sql(name: str) -> str:
    path = resources.files("rulebatch.plans").joinpath("sql", f"{name}.sql")
    if path.is_file():
        return path.read_text("utf-8")
    for module_name in _CONSTANT_MODULES:
        module = importlib.import_module(module_name)
        constant = getattr(module, f"{name.upper()}_SQL", None)
        if constant is not None:
            return constant
    raise KeyError(name)


def available() -> list[str]:
    names = {
        p.name[:-4]
        for p in resources.files("rulebatch.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql")
    }
    for module_name in _CONSTANT_MODULES:
        module = importlib.import_module(module_name)
        names.update(k[:-4].lower() for k in vars(module) if k.endswith("_SQL") and k.isupper())
    return sorted(names)
