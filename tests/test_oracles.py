"""Every query that has reference SQL beside its code matches it as a bag of rows.

Each ``<name>.sql`` file in a plan package pairs with the function of the
same name in that package; both run over the same tables, Spark through
the library and DuckDB through the SQL.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import ebbtide.plans as plans
from ebbtide.plans.common import sql_names, sql_text
from tests.bags import bag, diff, duck_rows, spark_rows


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        if not info.ispkg:
            continue
        mod = importlib.import_module(f"ebbtide.plans.{info.name}")
        for name in sql_names(mod.__file__):
            out.append(pytest.param(mod, name, id=name))
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", _cases())
def test_matches_reference_sql(spark, mod, name, data, tmp_path):
    from tests.conftest import data_root

    root = f"{data_root()}/{data}"
    fn = getattr(mod, name)
    df = fn(spark, root)
    cols, expected = duck_rows(sql_text(mod.__file__, name), root)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = bag(spark_rows(df))
    want = bag(expected)
    assert got == want, diff(got, want)
