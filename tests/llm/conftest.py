from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from rowtide.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary(spark)
