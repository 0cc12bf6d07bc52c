import os

import pytest

from salesmart.llm.staging import equip_workers


@pytest.fixture(autouse=True)
def workers(spark):
    equip_workers(spark)


@pytest.fixture(scope="session")
def small(spark):
    return lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))
