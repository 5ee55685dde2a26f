"""Every job with a reference query must match DuckDB on the same tables.

A job module constant ``NAME_SQL`` is the reference for the job function ``name`` in the
same module. Each pair runs on the small and the odd tables (nulls, repeats, hot keys).
"""

import importlib
import os

import pytest

from tests.sqlcheck import assert_same, duck

MODULES = ["orders", "profiling", "customers", "predictions", "ingest", "segments", "imputation", "modelling",
           "streams"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"basketlens.jobs.{m}")
        except ModuleNotFoundError:
            continue
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append((m, name[:-4].lower()))
    return out


@pytest.mark.parametrize("module,name", _pairs())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, module, name, folder):
    tables = os.path.join(data_root, folder)
    mod = importlib.import_module(f"basketlens.jobs.{module}")
    expected = duck(tables, getattr(mod, f"{name.upper()}_SQL"))
    assert_same(getattr(mod, name)(spark, tables), expected)
