"""Indicators updated after late lines equal those of a new full run."""

import tempfile

from costline.plans.model import LedgerModel
from costline.plans.updates import REPORTED, IndicatorStore
from costline.sources.tables import Tables


def test_updates_equal_a_full_run(spark, sf_small):
    t = Tables(spark, sf_small)
    # Late lines of a few months only, so that most years stay as they are.
    late = "glupmj >= 125001 and gldgj div 1000 in (120, 124)"
    store = IndicatorStore(spark, tempfile.mkdtemp(prefix="costline-updates-test-"))
    early, known = t.replace(gl_lines=t.gl_lines.where("glupmj < 125001")), t.gl_lines.where(f"glupmj < 125001 or {late}")
    store.update(early)
    commits = {name: {c["bucket"]: c["number"] for c in store._by_year(name, "year int")._commits()} for name in REPORTED}
    moved = store.update(t.replace(gl_lines=known)).collect()
    old, new = LedgerModel(early), LedgerModel(t.replace(gl_lines=known))
    values = {}
    for name, (kind, code, measures) in REPORTED.items():
        rows = getattr(new, name)
        stored = store.read(name, rows.schema)
        assert stored.count() == rows.count() and stored.exceptAll(rows).isEmpty()
        after = {c["bucket"]: c["number"] for c in store._by_year(name, "year int")._commits()}
        unchanged = {year for year in after if after[year] == commits[name].get(year)}
        assert {2018, 2022} <= unchanged and 2024 not in unchanged
        for when, model in enumerate((old, new)):
            for r in getattr(model, name).collect():
                for measure in measures:
                    values.setdefault((kind, r[code], r.period_id, measure), [0, 0])[when] = r[measure]
    want = {k: (a, b, b - a) for k, (a, b) in values.items() if a != b}
    assert want and {tuple(r)[:4]: tuple(r)[4:] for r in moved} == want
    assert store.update(t.replace(gl_lines=known)).isEmpty()
