"""How many rows are put in order to look back in time."""

from clickwise.plans import reading_paths


def written(monkeypatch, module):
    """Row counts of what ``module`` writes between its steps, in order."""
    counts, write = [], module.materialize

    def counted(df, path):
        out = write(df, path)
        counts.append(out.count())
        return out

    monkeypatch.setattr(module, "materialize", counted)
    return counts


def test_views_of_pages_that_no_ad_showed_are_left_out_early(spark, monkeypatch):
    counts = written(monkeypatch, reading_paths)
    # Made-up visits: one to the page of an ad, the others elsewhere.
    views = spark.createDataFrame([("u", d, 1000) for d in range(50)], "uuid string, document_id long, timestamp long")
    shown = spark.createDataFrame(
        [("u", 7, 10, 1, 2, 1)], "uuid string, document_id long, timestamp long, display_id long, ad_id long, clicked int"
    )
    assert [r.display_id for r in reading_paths.credit_visits(views, shown).collect()] == [1]
    assert counts[-1] == 2
