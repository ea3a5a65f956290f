"""The target's schema after random statements, against a plain run through them one by one."""

import random

import pytest

from tidemark.operators import schema_apply

SCHEMA = ("db string, seq long, change_index int, action string, target_table string, new_name string, column_name string, "
          "target_type string, defs array<struct<name:string,target_type:string>>")


def run_statements(rows):
    """Every event: (db, seq, index, kind, table, columns, message)."""
    catalog, out = {}, []
    for db, seq, index, action, table, new, column, kind, defs in sorted(rows, key=lambda r: r[:3]):
        cols, message = catalog.get((db, table)), None
        if action == "create":
            if cols is not None:
                continue
            catalog[db, table] = dict(defs)
        elif action == "rename":
            if cols is None or (db, new) in catalog:
                message = "rename: source missing or target exists"
            else:
                catalog[db, new] = catalog.pop((db, table))
                out.append((db, seq, index, "version", table, None, None))
                table = new
        elif cols is None:
            message = f"{action}: table missing"
        elif (column in cols) == (action == "add_column"):
            message = f"{action}: column {'exists' if column in cols else 'missing'}"
        elif action == "drop_column":
            del cols[column]
        else:
            cols[column] = kind
        now = None if message else tuple(catalog[db, table].items())
        out.append((db, seq, index, "failed" if message else "version", table, now, message))
    return out


def random_statements(seed, n=150):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        action = rng.choice(["create", "rename", "rename", "add_column", "add_column", "modify_column", "drop_column"])
        on_column = action.endswith("column")
        rows.append((rng.choice("xy"), i // 2, i % 2, action, rng.choice("abcd"), rng.choice("abcd") if action == "rename" else None,
                     rng.choice("klmn") if on_column else None, f"T{i}" if on_column and action != "drop_column" else None,
                     [(c, f"T{i}") for c in rng.sample("klmn", rng.randint(0, 3))] if action == "create" else None))
    return rows


@pytest.mark.parametrize("seed", [None, 1, 2, 3])
def test_statements_leave_the_same_schema(spark, seed):
    rows = [] if seed is None else random_statements(seed)
    events = schema_apply.apply_statements(spark.createDataFrame(rows, SCHEMA)).collect()
    got = [(*r[:5], None if r.columns is None else tuple(tuple(c) for c in r.columns), r.message) for r in events]
    assert sorted(got, key=repr) == sorted(run_statements(rows), key=repr)
