"""The stages of the daily job, orchestrated by :func:`starhouse.plans.run.run_etl`."""
