"""Combined feeds, lead time, replayed scores and case files against direct computations."""

import datetime
import os

import pytest
from conftest import data_root
from helpers import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from fraudscope.operators.combined import combined_transactions
from fraudscope.operators.models import train_boosted
from fraudscope.plans.features import build_account_features
from fraudscope.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def model_path(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "boosted")
    train_boosted(build_account_features(spark, sf001), 4, positive_weight=3.0).write().save(path)
    return path


def test_account_spelling_does_not_matter(spark, sf0001):
    card, landed = read_table(spark, sf0001, "txns"), read_table(spark, sf0001, "bronze_txns")
    respelled = [t.withColumn("account_id", F.concat(F.lit(" "), F.lower("account_id"), F.lit("\t"))) for t in (card, landed)]
    plain = combined_transactions(card, landed)
    again = combined_transactions(respelled[0].union(respelled[0]), respelled[1])
    assert_same_rows(rows_of_spark(again, plain.columns), rows_of_spark(plain, plain.columns))
