import os

import pytest


@pytest.fixture(scope="session")
def medium_dir(small_dir):
    return os.path.join(os.path.dirname(small_dir), "sf0.01")
