"""Quality rules on a table whose columns have the names of their own steps. All texts are made up."""

from scorewright.llm.quality_rules import judge_documents


def test_columns_of_any_name_pass_through(spark):
    names = ["bulk_g0", "centre", "precision", "scale", "fit", "x", "row", "g0", "distance"]
    rows = [(k, " ".join(f"word{(k * 7 + i * i) % 97}" for i in range(80)), None, "web", *range(len(names))) for k in range(20)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in names)
    judged = judge_documents(spark.createDataFrame([*rows, (None, None, None, None, *[0] * len(names))], schema))
    found = judged.collect()
    assert len(found) == 21 and all(r.kept == (r.doc_id is not None) for r in found)
    assert all(r.scale == 3 and r["row"] == 6 for r in found if r.kept)
