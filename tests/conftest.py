import os
from pathlib import Path

import duckdb
import pytest

from touchline.session import build_session

ALL_TABLES = ["fixture_rows", "squad_rows", "site_pages", "competitions", "seasons", "teams",
              "players", "player_stats", "fixtures", "team_results"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[*]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    path = data_root / request.param
    if not path.exists():
        path = data_root.parent / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ALL_TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def normalise(rows):
    import math

    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql):
    got = normalise(df.collect())
    exp = normalise(con.execute(sql).fetchall())
    assert len(got) == len(exp)
    assert got == exp


def make_df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)
