"""Column expressions: pseudonyms, missing values, parsing and exact rounding."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.functions.calendar import parse_order_time, weekday_label
from vitrine.functions.money import div_round, parse_money
from vitrine.functions.text import MISSING_TOKENS, pseudonym


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


def test_pseudonym_vectors(spark):
    cases = {"Ana": "dea210f058b4", " Ana": "4f4de507edd0", "ana": "24d4b96f58da", "João": "9c48393460d7",
             "Bia": "209b552bda70", "01310": "cba5aecb8b35"}
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", pseudonym(F.col("v")).alias("h"))
    assert {r.v: r.h for r in df.collect()} == cases


def test_missing_values_become_marker(spark):
    blanks = [None, "", " ", "\t", " ", "  \n", *MISSING_TOKENS]
    df = spark.createDataFrame([(b,) for b in blanks], "v string").select(pseudonym(F.col("v")).alias("h"))
    assert {r.h for r in df.collect()} == {"nao_informado"}
    assert one(spark, pseudonym, "nan ") != "nao_informado"
    decomposed = "João"
    assert one(spark, pseudonym, decomposed) != one(spark, pseudonym, "João")


def test_parse_money_and_time(spark):
    assert one(spark, parse_money, "89.9") == Decimal("89.90")
    assert one(spark, parse_money, "-5") == Decimal("-5.00")
    for bad in ["", "N/A", "1,50", "abc", None, " 5"]:
        assert one(spark, parse_money, bad) is None
    assert str(one(spark, parse_order_time, "2024-02-29T23:59:59")) == "2024-02-29 23:59:59"
    for bad in ["2023-02-30 10:00:00", "2023-01-01", "", None, "01/02/2023 10:00:00"]:
        assert one(spark, parse_order_time, bad) is None


def test_weekday_labels(spark):
    df = spark.sql("SELECT explode(sequence(TIMESTAMP_NTZ'2025-01-05 12:00:00', "
                   "TIMESTAMP_NTZ'2025-01-11 12:00:00', INTERVAL 1 DAY)) AS t")
    labels = [r.w for r in df.select(weekday_label(F.col("t")).alias("w")).collect()]
    assert labels == ["Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
                      "Sexta-feira", "Sábado"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=40))
def test_div_round_is_exact(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), d) for n, d in pairs]
    got = spark.createDataFrame(rows, "n decimal(20,2), d long").select(
        "n", "d", div_round(F.col("n"), F.col("d")).alias("r")).collect()
    for r in got:
        want = None if r.d == 0 else (r.n / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r == want
