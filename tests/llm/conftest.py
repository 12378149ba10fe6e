from functools import partial

import pytest

from tests.support import sql_rows


@pytest.fixture(scope="session")
def corpus_sql(medium_dir):
    """Return a function that runs SQL against the tables in `medium_dir`."""
    return partial(sql_rows, medium_dir)
