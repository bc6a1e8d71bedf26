"""Jobs: functions of (spark, data_dir) that read the input tables and run operators."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns, for tests."""
    return resources.files("riskframe.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("riskframe.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


JOB_MODULES = (
    "riskframe.plans.portfolio_jobs",
    "riskframe.plans.profile_jobs",
    "riskframe.plans.stats_jobs",
    "riskframe.plans.scoring_jobs",
    "riskframe.plans.evaluation_jobs",
    "riskframe.plans.model_jobs",
    "riskframe.plans.assistant_jobs",
    "riskframe.plans.intake_jobs",
    "riskframe.plans.batch",
)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    import importlib

    for module in JOB_MODULES:
        try:
            mod = importlib.import_module(module)
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
