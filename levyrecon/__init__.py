"""Reconciliation and reporting of a flat per-transfer levy on a double-entry bank ledger.

The jobs are Spark DataFrame plans: see ``plans.levy.LevyPlan`` for the stage graph,
``plans.daily`` for the daily job and backfill, and ``plans.queries`` for the named reports.
"""
