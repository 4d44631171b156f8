import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from gradeflow.schemas import GRID
from gradeflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8, app_name="gradeflow-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def grid(spark, source_id, source_seq, title, rows, width=None):
    """A grid DataFrame from {row_num: [cells]}; missing rows up to the last are blank."""
    last = max(rows) if rows else 0
    width = width or max((len(c) for c in rows.values()), default=1)
    data = []
    for r in range(1, last + 1):
        cells = list(rows.get(r, []))
        cells += [""] * (width - len(cells))
        data.append((source_id, source_seq, title, r, cells))
    return spark.createDataFrame(data, GRID)
