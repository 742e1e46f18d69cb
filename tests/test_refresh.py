"""The full refresh resumes after a stop and ends with the tables of an uninterrupted run."""

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from marketlens.plans import marts
from marketlens.plans.refresh import STAGES, Refresh


def _small_models():
    # Small models keep the test quick; the stage logic does not depend on model size.
    return {"logistic_regression": (LogisticRegression(weightCol="weight", maxIter=20), True),
            "random_forest": (RandomForestClassifier(weightCol="weight", numTrees=5, seed=1), False)}


def test_refresh_resumes_and_matches(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    r = Refresh(spark, folder, str(tmp_path / "refresh"), model_specs=_small_models())
    first = r.run(stop_after="cohort_growth").collect()
    assert [x["stage"] for x in first] == list(STAGES[:5])
    resumed = Refresh(spark, folder, str(tmp_path / "refresh"), model_specs=_small_models()).run().collect()
    assert [x["stage"] for x in resumed] == list(STAGES)
    assert all(x["status"] in ("done", "skipped") for x in resumed)
    written = sorted(tuple(x) for x in r.read("mart", "kpi_monthly").collect())
    direct = sorted(tuple(x) for x in marts.kpi_monthly(spark, folder).collect())
    assert written == direct


def test_warehouse_reads_the_written_star_schema(spark, data_dir, tmp_path):
    from marketlens.operators import kpi
    from marketlens.sources.warehouse import Warehouse

    folder = f"{data_dir}/sf0.001"
    root = str(tmp_path / "refresh")
    Refresh(spark, folder, root, model_specs=_small_models()).run(stop_after="mart_build")
    w = Warehouse.from_refresh(spark, root)
    written = sorted(tuple(x) for x in kpi.kpi_monthly(w.mart).collect())
    direct = sorted(tuple(x) for x in marts.kpi_monthly(spark, folder).collect())
    assert written == direct
