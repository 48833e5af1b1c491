"""Pre-match features against a plain loop over all earlier matches."""

from conftest import normalise
from touchline import jobs


def _form(rows, name, date):
    past = sorted((r for r in rows if r.team == name and r.date < date), key=lambda r: (r.date, r.opponent))
    last = past[-5:]
    return ((date - past[-1].date).days if past else None, sum(map(_points, last)),
            sum(int(r.gf - r.ga) for r in last if r.gf is not None and r.ga is not None))


def _points(r):
    if r.gf is None or r.ga is None:
        return 0
    return 3 if r.gf > r.ga else 1 if r.gf == r.ga else 0


def test_features_equal_a_plain_loop(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = jobs.gold_fixtures(spark, folder).select("date", "team", "opponent", "gf", "ga").collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.team, []).append(r)
    want = []
    for r in rows:
        met = [x for x in by_name[r.team] if x.opponent == r.opponent and x.date < r.date]
        want.append((r.date, r.team, r.opponent, *_form(by_name[r.team], r.team, r.date),
                     *_form(by_name.get(r.opponent, []), r.opponent, r.date), len(met), sum(map(_points, met))))
    assert normalise(jobs.pre_match_features(spark, folder).collect()) == normalise(want)
