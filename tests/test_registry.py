"""The mapping registry: deduction, seed loading, merges and admin edits."""

from pyspark.sql import functions as F

from recordflow import jobs, vocabulary
from recordflow.operators import registry


def test_deduce_rules(spark):
    cols = spark.createDataFrame([("S", c) for c in ("cnpj", "legal_name", "phone_valid", "foo",
                                                     "Phone")],
                                 "source_key string, source_column string")
    got = {r.source_column: (r.destination_field, r.additional_info_key, r.confidence)
           for r in registry.deduce_mappings(cols, vocabulary.rules_frame(spark)).collect()}
    assert got == {"cnpj": ("additionalInfo", "sourceTaxId", "medium"),
                   "legal_name": ("title", None, "high"),
                   "phone_valid": (None, None, None),
                   "foo": ("additionalInfo", None, "low"),
                   "Phone": ("additionalInfo", None, "low")}


def test_merge_is_idempotent_and_never_overwrites(spark, sf_dir):
    existing = jobs._mappings(spark, sf_dir)
    once = jobs.merge_new_mappings(spark, sf_dir)
    proposed = registry.normalize_seed(jobs._seed(spark, sf_dir))
    twice = registry.merge_new_mappings(once, proposed)
    assert twice.count() == once.count()
    keys = ["source_key", "source_table", "source_column"]
    old = existing.select(*keys, "destination_field", "origin")
    kept = once.join(old.select(*keys), keys, "left_semi").select(*keys, "destination_field", "origin")
    assert kept.exceptAll(old).count() == 0


def test_edit_survives_a_second_seed(spark, sf_dir):
    base = jobs._mappings(spark, sf_dir)
    edits = spark.createDataFrame(
        [(1, 1, True, "website", False, None, None)],
        "edit_id long, id long, set_destination boolean, destination_field string, "
        "set_transform boolean, transform string, edited_at timestamp").withColumn(
        "edited_at", F.current_timestamp())
    edited = registry.override_mappings(base, edits)
    reseeded = registry.merge_new_mappings(edited, registry.normalize_seed(jobs._seed(spark, sf_dir)))
    row = reseeded.join(edited.filter(F.col("id") == 1).select("source_key", "source_table",
                                                               "source_column"),
                        ["source_key", "source_table", "source_column"]).first()
    assert row.destination_field == "website" and row.origin == "admin"


def test_seed_first_row_wins_and_confidence_cleaned(spark, odd_dir):
    seed = jobs._seed(spark, odd_dir).orderBy("__file_order").collect()
    first = {}
    for r in seed:
        first.setdefault((r.source_key, r.source_table, r.source_column), r)
    got = {(r.source_key, r.source_table, r.source_column): r
           for r in jobs.normalize_seed(spark, odd_dir).collect()}
    assert got.keys() == first.keys()
    for k, r in first.items():
        g = got[k]
        assert g.destination_field == r.destination_field
        assert g.confidence == (None if r.confidence in (None, "unmapped") else r.confidence)
        assert g.additional_info_key == (r.additional_info_key
                                         if r.destination_field == "additionalInfo" else None)


def test_bootstrap_twice_adds_nothing(spark, sf_dir):
    from recordflow.plans import bootstrap
    first = bootstrap.plan_bootstrap(spark, jobs._listings(spark, sf_dir), jobs._records(spark, sf_dir),
                                     jobs._mappings(spark, sf_dir), jobs._pages(spark, sf_dir))
    reg = first.registry.cache()
    second = bootstrap.plan_bootstrap(spark, jobs._listings(spark, sf_dir),
                                      jobs._records(spark, sf_dir), reg, jobs._pages(spark, sf_dir))
    assert second.registry.count() == reg.count()
    assert second.summary.first().applied == 0
