import pytest

from clicktally.llm.corpus import read_table


@pytest.fixture(scope="session")
def text_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(spark, text_dir) -> dict[int, str]:
    return dict(
        read_table(spark, text_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
