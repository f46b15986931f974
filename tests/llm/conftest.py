import pytest

from twinsift.llm.jaccard_join import TILE_SHINGLES
from twinsift.llm.top_k import TILE_VALUES
from twinsift.session import BROADCAST_ROWS, TASK_EDGES


@pytest.fixture
def tight(cramped):
    """Return a session that disables broadcasting, salts hot keys and limits tiles to a few rows."""
    for limit, value in (
        (BROADCAST_ROWS, 0),
        (TASK_EDGES, 1000),
        (TILE_SHINGLES, 3000),
        (TILE_VALUES, 400),
    ):
        cramped.conf.set(limit.setting, str(value))
    return cramped
