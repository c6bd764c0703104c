"""Simulate executor loss: every task that reads the documents fails once, after processing all of its input."""

from random import Random

import pytest
from pyspark import TaskContext

from snapdelta.llm.exact_dedup import drop_exact_copies
from snapdelta.llm.line_dedup import drop_similar_lines
from snapdelta.llm.mixing import schedule_mixture
from snapdelta.llm.near_dedup import group_near_copies
from snapdelta.llm.pii import detect_pii
from snapdelta.llm.sharding import shard_by_bytes
from tests.llm.corpora import documents, generate_text, replace_random_words
from tests.support import bag

OPERATORS = {
    "exact copies": drop_exact_copies,
    "near copies": group_near_copies,
    "lines": lambda docs: drop_similar_lines(docs).drop("removed_lines"),
    "mixture": lambda docs: schedule_mixture(docs, {"a": 2, "b": 1}),
    "personal data": lambda docs: detect_pii(docs).documents.selectExpr(
        "doc_id", "string(spans)"
    ),
    "shards": lambda docs: shard_by_bytes(docs, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    rng = Random(0)
    originals = [f"{generate_text(rng, 300)} 10.0.0.{i}" for i in range(8)]
    rows = [
        (
            doc_id,
            replace_random_words(rng, originals[doc_id % 8], doc_id % 3),
            "ab"[doc_id % 2],
        )
        for doc_id in range(48)
    ]
    docs = documents(spark, rows).select("doc_id", "text", "source")
    flaky_docs = docs.mapInArrow(fail_at_end_of_first_attempt, docs.schema)
    assert bag(OPERATORS[name](flaky_docs)) == bag(OPERATORS[name](docs))
