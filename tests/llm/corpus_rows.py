"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Null, empty, blank and very long texts, repeated rows, a repeated id, no id.
ODD = [
    (0, None, "en", "a", None), (1, "", "en", "a", 0), (2, " \n\t\n ", None, None, 5),
    (3, "one short line here\nand a second line", "en", "a", 37), (3, "one short line here\nand a second line", "en", "a", 37),
    (4, "One Short Line Here \nsomething else altogether", "en", "b", 46), (5, "word " * 40_000, "en", "b", 200_000),
    (5, "the same id with another text", "en", "b", 29), (None, "a text without any id at all", "en", "b", 28),
]


def documents(spark, rows=ODD, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def with_clashes(docs, *names):
    """docs with extra columns that carry the names of an operator's results."""
    from pyspark.sql import functions as F

    return docs.withColumns({name: F.lit("clash") for name in names})
