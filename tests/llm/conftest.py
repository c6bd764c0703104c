import pyarrow.parquet as pq
import pytest

from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return the sample document texts, keyed by `doc_id`."""
    return dict(
        zip(
            *pq.read_table(
                f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def quality(corpus_dir) -> dict[int, int]:
    """Return the quality labels, keyed by `doc_id`."""
    return dict(
        zip(
            *pq.read_table(
                f"{corpus_dir}/labels.parquet", columns=["doc_id", "quality"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture
def without_broadcasts(monkeypatch, many_tasks):
    """Disable size-based broadcasts to force the query plans used for large inputs."""
    monkeypatch.setattr("snapdelta.operators.skew.BROADCAST_ROWS", -1)
