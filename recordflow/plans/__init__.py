"""Whole jobs built from the operators: bootstrap, migrate, deliver, replay.

Plans store what they produce (catalog, registry, target records, outcomes,
ledger, checkpoints, parents) under an output folder and return the stored
tables read back, so later steps never recompute an earlier one.
"""
