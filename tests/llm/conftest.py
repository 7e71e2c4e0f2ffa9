import os

import pytest


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with given ids and texts, and columns whose names clash with results."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", "web", len(text or ""), "kept") for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, score string",
        )

    return make
