"""Physical-plan checks: one scan and no join for profiles, pruned scans, no unpartitioned row-level windows."""

import re

from fraudscope.plans import features as feature_jobs
from fraudscope.plans import monitoring as monitoring_jobs
from fraudscope.plans import scores as score_jobs


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_profile_is_one_scan_without_join(spark, sf001, capsys):
    text = plan_text(feature_jobs.account_behaviour_job(spark, sf001), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "Join" not in text
    assert "PushedFilters: [IsNotNull(account_id)]" in text
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "received_at" not in read and "transaction_type" not in read


def test_spike_windows_are_partitioned(spark, sf001, capsys):
    text = plan_text(monitoring_jobs.amount_spikes_job(spark, sf001), capsys)
    windows = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", text)
    assert windows
    for args in windows:
        # Every window over row-level data is partitioned by the account (and chunk).
        assert "account_id" in args


def test_ranking_metrics_avoid_global_row_windows(spark, sf001, capsys):
    text = plan_text(score_jobs.roc_auc_job(spark, sf001), capsys)
    assert "Window" in text
    assert "SinglePartition" not in text
