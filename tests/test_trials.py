"""The scorecard of generating models and the trial of the risk rules. All answers, people and transactions are made up."""

import json
from decimal import Decimal

import pytest

from ledgerloom.operators import risk_trial

REQUESTS = "request_id string, stage string, model string, user_id string, months int"
RESPONSES = "request_id string, created_at timestamp, content string, error string, prompt_tokens int, completion_tokens int"


def history(n_income, income, n_spent, spent, **fields):
    row = {"timestamp": "2025-02-01T10:00:00Z", "currency": " gbp ", **fields}
    return json.dumps([{**row, "amount": income, "is_income": True}] * n_income + [{**row, "amount": -spent, "is_income": False}] * n_spent)


def test_scores_count_missed_and_wrong_flags(spark):
    rows = [("x", "x"), ("x", None), (None, "x"), (None, None), ("y", "x"), ("z", None)]
    scores = {r["flag"]: tuple(r)[1:] for r in risk_trial.score_flags(
        spark.createDataFrame(rows, "planted_flag string, found_flag string")).collect()}
    assert scores == {"x": (2, 3, 1, 1 / 2, 1 / 3), "y": (1, 0, 0, 0.0, None), "z": (1, 0, 0, 0.0, None)}
