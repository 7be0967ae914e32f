"""Checks on physical plans: what crosses a shuffle, and where Python runs."""

import os
import re

from birdlens.plans import sentiment as SE
from birdlens.plans import store_metrics as S
from tests.conftest import plan_text


def exchange_inputs(plan: str) -> list[str]:
    """The ``Input`` line of every Exchange node in a formatted plan."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b.split("Input", 1)[1].split("\n", 1)[0] for b in blocks
            if b.startswith("Exchange") and "Input" in b]


def test_metric_shuffles_carry_flags_not_text(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_text(S.text_trend(spark, base))
    inputs = exchange_inputs(plan)
    assert inputs
    assert all("fullText" not in i for i in inputs)
    assert "SortAggregate" not in plan


def test_full_merge_keeps_all_columns(spark, data_root):
    plan = plan_text(S.current_store(spark, os.path.join(data_root, "sf0.001")))
    assert "FullOuter" in plan


def test_default_sentiment_path_runs_without_python(spark, data_root):
    plan = plan_text(SE.backfill(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
