"""Test that retrying a partially completed task does not change results."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from reelmart.llm.quality_model import word_vectors
from reelmart.llm.repeats import remove_repeats
from reelmart.llm.simhash import drop_near_duplicates
from tests.llm.corpus import to_multiset, documents, generate_prose

JOBS = {
    "repeats": lambda docs: to_multiset(remove_repeats(docs)),
    "near_duplicates": lambda docs: to_multiset(drop_near_duplicates(docs)),
    "word_vectors": lambda docs: word_vectors(docs).tobytes(),
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retry_does_not_double_count_documents(spark, setting, name):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    docs = documents(spark, [(n, generate_prose(n % 50)) for n in range(60)])
    assert JOBS[name](docs.mapInArrow(fail_first_attempt, docs.schema)) == JOBS[name](
        docs
    )
