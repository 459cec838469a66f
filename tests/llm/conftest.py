import pytest

from ledgerlight.llm.production import read_table
from ledgerlight.session import clone_session
from ledgerlight.sources import scratch


@pytest.fixture(autouse=True)
def workers_without_the_package(spark, monkeypatch):
    """Keep the working directory off the Python workers' path, so they lack the package as real executors would."""
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")


@pytest.fixture
def large_scale(spark, monkeypatch):
    """Return a session that simulates large-table plans by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(scratch, "scanned_bytes", lambda _: 2**40)
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )


@pytest.fixture(scope="session")
def labelled_sample(spark, sample_dir):
    """Return the sample documents joined with their labels, as a pandas DataFrame."""
    docs_pdf, labels_pdf = (
        read_table(spark, sample_dir, name).toPandas()
        for name in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, how="left")
