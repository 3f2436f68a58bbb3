"""Every job that has reference SQL beside it returns exactly the rows of that SQL.

The SQL constants live next to the jobs they describe (``NAME_SQL`` for the
job ``name``); DuckDB runs them over the same Parquet tables.  Each pair runs on
the small scale and on the odd copy of the tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import keyflow.plans
from helpers import assert_matches_sql, sf_dir, data_root


def _pairs() -> list[tuple[str, str]]:
    found = []
    for info in pkgutil.iter_modules(keyflow.plans.__path__):
        mod = importlib.import_module(f"keyflow.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and callable(getattr(mod, name[:-4].lower(), None)):
                fn = getattr(mod, name[:-4].lower())
                params = list(inspect.signature(fn).parameters)
                if getattr(fn, "__module__", None) == mod.__name__ and params == ["spark", "data_dir"]:
                    found.append((mod.__name__, name[:-4].lower()))
    return sorted(found)


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) > 40


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", PAIRS)
def test_job_matches_sql(spark, module, job, where):
    data_dir = sf_dir("0.001") if where == "sf0.001" else f"{data_root()}/odd"
    mod = importlib.import_module(module)
    df = getattr(mod, job)(spark, data_dir)
    # Ratios of sums may differ in the last bits between engines.
    assert_matches_sql(df, data_dir, getattr(mod, job.upper() + "_SQL"), rel=1e-9)
