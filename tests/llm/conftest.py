from pathlib import Path

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string, n string, rate string"


@pytest.fixture(scope="session", autouse=True)
def package_for_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).resolve().parents[2])


@pytest.fixture
def docs(spark):
    """Builds documents from texts, with null columns and extra ones whose names the operators use themselves."""

    def build(texts, first_id=0):
        rows = [(first_id + i, text, None, None, None, "x", "y", "z") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
