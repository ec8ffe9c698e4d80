"""Where the test tables are: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)
